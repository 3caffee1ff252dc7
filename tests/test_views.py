"""The live views give the same rows as the model's jobs, also for made-up customers with many ties."""

from __future__ import annotations

import pytest

from rfmspark import jobs
from rfmspark.plans.views import register_model_views, scores_sql


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_views_equal_the_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    register_model_views(spark, folder)
    expected = jobs.rfm_segments_job(spark, folder)
    views = spark.table("rfmsegments")
    assert views.columns == expected.columns
    assert sorted(map(str, views.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("customers", [0, 1, 3, 4, 1003])
def test_scores_with_ties(spark, customers):
    spark.range(customers).selectExpr(
        "if(id = 5, NULL, id * 37 - 40) AS customerid", "DATE '2025-01-01' AS lastorderdate",
        "CAST(if(id % 7 = 0, NULL, id % 5 - 2) AS INT) AS recencydays", "id % 3 + 1 AS frequency",
        "CAST(if(id % 11 = 0, NULL, (id * 7919) % 2003 / 4 - 20) AS DECIMAL(18,2)) AS monetary",
    ).createOrReplaceTempView("rfmbase")
    place = "ntile(4) OVER (ORDER BY {0} NULLS LAST, customerid NULLS LAST)"
    plain = spark.sql(
        f"SELECT customerid, 5 - {place.format('recencydays')}, {place.format('frequency')}, {place.format('monetary')} FROM rfmbase"
    )
    banded = spark.sql(scores_sql()).select("customerid", "rscore", "fscore", "mscore")
    assert sorted(map(tuple, banded.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
