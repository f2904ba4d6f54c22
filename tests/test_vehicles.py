"""Vehicle linking against brute-force versions that compare every pair of records."""

import itertools
import math
import re

from crashlens import schemas as S
from crashlens.operators.components import connected_components
from crashlens.plans import vehicles as W
from tests.micro import micro_tables

VIN_RE = re.compile(r"^[A-HJ-NPR-Z0-9]{17}$")
PLACEHOLDERS = set(S.PLACEHOLDER_LABELS)


def valid(vin):
    return vin is not None and bool(VIN_RE.match(vin)) and vin != vin[0] * 17


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: min(groups[find(n)]) for n in nodes}


def test_components_on_chains(spark):
    # Made-up links: 1-2 via a, 2-3 via b, 3-4 via c (a chain), 10-11 via z; 20 alone.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (10, "z"), (11, "z"), (20, "q")]
    df = spark.createDataFrame(edges, "record long, key string")
    got = {r.record: r.component for r in connected_components(spark, df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20}


def _unit(crash, unit, vin, make="FORD", model="F150", year="2015", colour="BLK", zip_code="75001"):
    row = {c: None for c in S.UNITS_COLUMNS}
    row.update(CRASH_ID=crash, UNIT_NBR=unit, VIN=vin, VEH_MAKE_ID=make, VEH_MOD_ID=model, VEH_MOD_YEAR=year, VEH_COLOR_ID=colour, OWNR_ZIP=zip_code)
    return tuple(row[c] for c in S.UNITS_COLUMNS)


# Made-up vehicles: VIN_A crashes twice and once more with a one-character typo;
# VIN_B shares every attribute with VIN_A; VIN_C is alone with its attributes;
# crash 10's VIN differs from VIN_A only in the last character.  The records after
# it lack a VIN or an end of it, and an attribute or two.
VIN_A = "1FTFW1ET5DFC10312"
VIN_A_TYPO = "1FTFW1ET5DFC10512"
VIN_B = "1FTFW1ET5DFC99999"
VIN_C = "2T1BURHE0JC034461"
UNITS = [
    _unit(1, 1, VIN_A),
    _unit(2, 1, VIN_A),
    _unit(3, 2, VIN_A_TYPO),
    _unit(4, 1, VIN_B),
    _unit(5, 1, VIN_C, make="TOYOTA", model="COROLLA", year="2018", colour="WHI", zip_code="75217"),
    _unit(6, 1, None, make="TOYOTA", model="COROLLA", year="2018", colour="WHI", zip_code="75217"),
    _unit(7, 1, "00000000000000000"),
    _unit(8, 1, "VIN NOT AVAILABLE"),
    _unit(9, 1, None, make="NA", model=None),
    _unit(10, 1, "1FTFW1ET5DFC10310", year="2016"),
    _unit(11, 1, "t1burhe0jc034461", make="TOYOTA", colour=None),
    _unit(12, 1, None, make="TOYOTA", model="COROLLA", year="2018", colour="GRY", zip_code="75217"),
    _unit(13, 1, None, make="TOYOTA", model="COROLLA", year="2018", colour=None, zip_code="75999"),
    _unit(14, 1, VIN_A, colour="GRY"),
]


def clean(v):
    if v is None or not v.strip() or v.strip().upper() in PLACEHOLDERS:
        return None
    return v.strip().upper()


def brute_force(units):
    recs, short = {}, {}
    for r in units:
        d = dict(zip(S.UNITS_COLUMNS, r))
        year = d["VEH_MOD_YEAR"] if d["VEH_MOD_YEAR"] and re.fullmatch(r"[0-9]{4}", d["VEH_MOD_YEAR"]) else None
        zip_code = d["OWNR_ZIP"] if d["OWNR_ZIP"] and re.fullmatch(r"[0-9]{5}", d["OWNR_ZIP"]) else None
        attrs = (clean(d["VEH_MAKE_ID"]), clean(d["VEH_MOD_ID"]), year, clean(d["VEH_COLOR_ID"]), zip_code)
        recs[(d["CRASH_ID"], d["UNIT_NBR"])] = (d["VIN"] if valid(d["VIN"]) else None, attrs)
        short[(d["CRASH_ID"], d["UNIT_NBR"])] = (d["VIN"] or "").upper()

    def vin_linked(a, b):
        va, vb = recs[a][0], recs[b][0]
        if va is None or vb is None:
            return False
        return va == vb or (va[-1] == vb[-1] and sum(x != y for x, y in zip(va, vb)) == 1)

    with_vin = [k for k, v in recs.items() if v[0] is not None]
    vin_comp = components(with_vin, vin_linked)

    def weight(i):
        """Bits by which agreement in attribute i speaks for one vehicle; equal ones by name."""
        pairs = [(a, b) for a, b in itertools.permutations(with_vin, 2) if recs[a][1][i] and recs[b][1][i]]
        share = lambda some: (sum(recs[a][1][i] == recs[b][1][i] for a, b in some) + 1) / (len(some) + 1)
        return math.log2(share([(a, b) for a, b in pairs if recs[a][0] == recs[b][0]]) / share(pairs)), W.ATTRIBUTES[i]

    out = {}
    for k, (vin, attrs) in recs.items():
        if vin is not None:
            out[k] = (vin_comp[k], "vin")
            continue
        ways = [(lambda o: short[k] in (recs[o][0][1:], recs[o][0][:-1]), "short_vin")]
        for absent in [None, *sorted(range(5), key=weight)]:
            used = [i for i in range(5) if i != absent]
            if all(attrs[i] for i in used):
                ways.append((lambda o, used=used: all(recs[o][1][i] == attrs[i] for i in used), "attributes_to_vin"))
        for fits, basis in ways:
            owners = {vin_comp[o] for o in with_vin if fits(o)}
            if len(owners) == 1:
                out[k] = (owners.pop(), basis)
                break
        else:
            out[k] = None
    left = [k for k in recs if out[k] is None]
    for k in left:
        same = [o for o in left if recs[o][1] == recs[k][1]]
        out[k] = (min(same), "attributes") if all(recs[k][1]) else (k, "unmatched")
    return out


def test_entity_resolution_matches_brute_force(spark):
    df = spark.createDataFrame(UNITS, S.declared_schema(S.UNITS))
    got = {(r.CRASH_ID, r.UNIT_NBR): (r.vehicle_id, r.basis) for r in W.vehicle_entity_resolution(spark, df).collect()}
    want = {k: (f"{c[0]}-{c[1]}", b) for k, (c, b) in brute_force(UNITS).items()}
    assert got == want
    assert got[(3, 2)][0] == got[(1, 1)][0] == "1-1"
    assert got[(4, 1)][0] != "1-1"
    assert got[(6, 1)] == ("5-1", "attributes_to_vin")
    assert got[(10, 1)][0] == "10-1"
    assert got[(11, 1)] == ("5-1", "short_vin")
    assert got[(12, 1)] == ("5-1", "attributes_to_vin")
    assert got[(13, 1)] == ("13-1", "unmatched")


def test_tables_that_grow_are_not_broadcast(spark):
    units = micro_tables(spark).units
    for linked in (W.vehicle_entity_resolution, W.shared_vehicle_crash_groups):
        assert "Broadcast" not in linked(spark, units)._jdf.queryExecution().executedPlan().toString()
