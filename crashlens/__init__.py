"""crashlens: vehicle-crash record analytics on Spark DataFrames.

Load the six crash extracts with ``crashlens.sources.tables.load_folder``,
then call any analysis in ``crashlens.plans`` on the loaded tables; each
returns a lazy DataFrame.  ``crashlens.plans.reports.run_reports`` runs the
whole batch job and stores one result folder per analysis.
"""
