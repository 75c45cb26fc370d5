"""The starter models."""

from martkit.operators import quality as Q
from martkit.plans.starter import first_model, second_model


def test_first_model_has_one_and_null(spark):
    assert sorted(r["id"] for r in first_model(spark).collect() if r["id"] is not None) == [1]
    assert first_model(spark).count() == 2


def test_second_model_keeps_id_one(spark):
    assert [r["id"] for r in second_model(first_model(spark)).collect()] == [1]


def test_starter_checks_flag_the_null_id(spark):
    first = first_model(spark)
    assert Q.not_null(first, "id").count() == 1
    assert Q.unique(first, "id").count() == 0
