"""The denormalising job over real CSV files: a small golden set (made up for
the test) with repeated keys on both sides, an unmatched quote and a
right-only key."""

import ast
import json
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tubejoin.plans.denormalise import denormalise_files, run_denormalise_job

QUOTES = """tube_assembly_id,supplier,quote_date,annual_usage,min_order_quantity,bracket_pricing,quantity,cost
TA-00001,S-1,2019-03-04,0,0,Yes,1,20.50
TA-00001,S-1,2019-03-04,0,0,Yes,10,4.25
TA-00002,S-2,2019-11-15,120,5,No,1,8.00
TA-00002,S-2,2019-11-15,120,5,No,1,8.00
TA-00003,S-1,2020-02-29,7,0,true,25,3.125
TA-11583,S-3,2020-01-01,,0,false,2,15
"""

BILLS = """tube_assembly_id,component_id_1,quantity_1,component_id_2,quantity_2,component_id_3,quantity_3,component_id_4,quantity_4,component_id_5,quantity_5,component_id_6,quantity_6,component_id_7,quantity_7,component_id_8,quantity_8
TA-00001,C-2,2,C-1,1,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
TA-00002,C-9,1,C-2,4,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
TA-00003,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
TA-11583,C-1,1,C-2,2,C-4,3,C-5,4,C-6,5,C-7,6,C-8,7,C-3,8
TA-00001,C-1,9,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
TA-00009,C-1,1,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
"""

COMPONENTS = """component_id,component_type_id,type,connection_type_id,outside_shape,base_type,height_over_tube,bolt_pattern_long,bolt_pattern_wide,groove,base_diameter,shoulder_diameter,unique_feature,orientation,weight
C-1,T-1,plug,K-1,oval,flat,12,NA,NA,No,20,NA,No,Yes,0.10
C-2,T-2,stud,K-2,hex,curved,15.5,40,30,Yes,NA,18,Yes,No,0.25
C-3,T-1,ring,K-1,,flat,9,NA,NA,No,14,NA,No,No,NA
C-2,T-0,duplicate,K-0,hex,flat,1,1,1,No,1,1,No,No,9.99
"""

EXPECTED = sorted(
    [
        ("TA-00001", "20.50", "C-2", "2", "stud", "plug", None),
        ("TA-00001", "4.25", "C-2", "2", "stud", "plug", None),
        ("TA-00002", "8.00", "C-9", "1", None, "stud", None),
        ("TA-00002", "8.00", "C-9", "1", None, "stud", None),
        ("TA-00003", "3.125", "NA", "NA", None, None, None),
        ("TA-11583", "15", "C-1", "1", "plug", "stud", "ring"),
    ],
    key=repr,
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


@pytest.fixture()
def inputs(scratch_dir):
    return (
        _write(f"{scratch_dir}/quotes", "price_quote.csv", QUOTES),
        _write(f"{scratch_dir}/bills", "bill_of_materials.csv", BILLS),
        _write(f"{scratch_dir}/components", "comp_boss.csv", COMPONENTS),
    )


def test_golden_join_all_slots(spark, inputs):
    df = denormalise_files(spark, *inputs, slots=range(1, 9))
    rows = df.select("tube_assembly_id", "cost", "component_id_1", "quantity_1", "comp1_type", "comp2_type", "comp8_type")
    assert sorted(map(tuple, rows.collect()), key=repr) == EXPECTED
    assert len(df.columns) == 136


def test_flagship_columns_and_text_untouched(spark, inputs):
    df = denormalise_files(spark, *inputs)
    assert len(df.columns) == 38
    assert df.count() == 6
    ta = df.where("tube_assembly_id = 'TA-11583'").first()
    assert ta["annual_usage"] == ""
    assert set(df.select("cost").toPandas()["cost"]) >= {"20.50", "8.00"}


def test_unmatched_quote_fails_when_asked(spark, scratch_dir, inputs):
    quotes = _write(f"{scratch_dir}/quotes2", "q.csv", QUOTES + "TA-77777,S-9,2020-01-01,1,1,No,1,2\n")
    df = denormalise_files(spark, quotes, inputs[1], inputs[2])
    assert df.where("tube_assembly_id = 'TA-77777'").first()["component_id_1"] is None
    with pytest.raises((Py4JJavaError, PySparkException)):
        denormalise_files(spark, quotes, inputs[1], inputs[2], on_unmatched="error").collect()


def test_short_line_fails(spark, scratch_dir, inputs):
    quotes = _write(f"{scratch_dir}/quotes3", "q.csv", QUOTES + "TA-1,S-1,2020-01-01\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        denormalise_files(spark, quotes, inputs[1], inputs[2]).collect()


def test_job_writes_text_json_and_manifest(spark, scratch_dir, inputs):
    out = run_denormalise_job(spark, *inputs, output_dir=f"{scratch_dir}/out")
    listed = [line.strip() for line in open(out["manifest"].replace("file:", "")) if line.strip()]
    assert listed
    lines = spark.read.text(listed).collect()
    assert len(lines) == 6
    records = [ast.literal_eval(r.value) for r in lines]
    assert all("comp1_type" not in r for r in records if r["tube_assembly_id"] == "TA-00003")
    assert sorted(r["cost"] for r in records) == sorted(["20.50", "4.25", "8.00", "8.00", "3.125", "15"])
    js = [json.loads(r.value) for r in spark.read.text(out["json"]).collect()]
    assert sorted(j["cost"] for j in js) == sorted(r["cost"] for r in records)
