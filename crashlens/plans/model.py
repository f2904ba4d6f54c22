"""Learning the chance that a person in a crash is killed.

One example per person (CRASH_ID, UNIT_NBR, PRSN_NBR): the label is whether
any report of the person says KILLED; features are the person's own
attributes and those of their own vehicle, never the injury counts, the
severity itself or the death time.  Re-reports of a person or vehicle are
reduced to one example with a grouped minimum per attribute, which is a
map-side combined aggregation.  The model is a Spark ML pipeline (string
indexing, one-hot encoding, logistic regression), trained and applied on
the executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import digit_age

PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

PERSON_FEATURES = [
    "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID",
    "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_SOL_FL", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID",
    "PRSN_DRG_SPEC_TYPE_ID", "PRSN_DRG_RSLT_ID", "DRVR_DRG_CAT_1_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_CLS_ID",
]
UNIT_FEATURES = [
    "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_BODY_STYL_ID", "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID",
    "FORCE_DIR_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_TRVL_DIR_ID",
    "FIRST_HARM_EVT_INV_ID",
]
CATEGORICAL = PERSON_FEATURES + UNIT_FEATURES
NUMERIC = ["age", "age_known", "age_65_plus"]
MISSING = "(missing)"


def person_examples(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per person: key, label ``killed`` (0/1), and feature columns."""
    people = persons.groupBy(*PERSON_KEY).agg(
        F.max(F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1).otherwise(0)).alias("killed"),
        F.min(digit_age("PRSN_AGE")).alias("_age"),
        *[F.min(c).alias(c) for c in PERSON_FEATURES],
    )
    vehicles = units.groupBy(*UNIT_KEY).agg(*[F.min(c).alias(c) for c in UNIT_FEATURES])
    examples = people.join(vehicles, UNIT_KEY, "left")
    return examples.select(
        *PERSON_KEY,
        F.col("killed").cast("double").alias("killed"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("_age"), F.lit(0)).cast("double").alias("age"),
        F.col("_age").isNotNull().cast("double").alias("age_known"),
        (F.coalesce(F.col("_age"), F.lit(0)) >= 65).cast("double").alias("age_65_plus"),
    )


def held_out(examples: DataFrame, modulus: int = 5) -> F.Column:
    """Persons of crashes whose id is divisible by ``modulus`` are kept for scoring only."""
    return (F.col("CRASH_ID") % modulus) == 0


def fatality_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    indexed = [f"{c}__idx" for c in CATEGORICAL]
    encoded = [f"{c}__vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="killed", regParam=reg_param, maxIter=max_iter),
        ]
    )


def training_examples(examples: DataFrame, modulus: int = 5) -> DataFrame:
    """The persons a model may learn from: those outside the held-out crashes."""
    return examples.where(~held_out(examples, modulus))


def train_fatality_model(examples: DataFrame, model_path: str, modulus: int = 5) -> PipelineModel:
    """Fit on persons outside the held-out crashes and store the model at ``model_path``.

    The training rows are kept (memory, then disk) while the pipeline makes
    its passes over them: one for string indexing and one per optimiser step.
    A lost executor's share is rebuilt from the lineage.
    """
    training = training_examples(examples, modulus).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fatality_pipeline().fit(training)
    finally:
        training.unpersist()
    model.write().overwrite().save(model_path)
    return model


def score_held_out(model: PipelineModel, examples: DataFrame, modulus: int = 5) -> DataFrame:
    """killed_probability for every held-out person."""
    scored = model.transform(examples.where(held_out(examples, modulus)))
    return scored.select(*PERSON_KEY, vector_to_array("probability")[1].alias("killed_probability"))


def fatality_classifier(persons: DataFrame, units: DataFrame, model_path: str, modulus: int = 5) -> DataFrame:
    """Train on most crashes, store the model, and score the held-out persons."""
    examples = person_examples(persons, units)
    model = train_fatality_model(examples, model_path, modulus)
    return score_held_out(model, examples, modulus)
