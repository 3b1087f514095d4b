"""A checked table: what readers see, what goes into quarantine, and what happens when too much fails."""

from pyspark.sql import functions as F

from faultline.operators.publication import Publication


def rows(spark, *amounts):
    return spark.createDataFrame(list(enumerate(amounts)), "id long, amount long")


def checks(**further):
    return {name: F.expr(fails) for name, fails in {"is_positive": "amount <= 0", "is_even": "amount % 2 = 1", **further}.items()}


def test_readers_see_the_last_table_that_passed(spark, tmp_path):
    publication = Publication(str(tmp_path))
    assert publication.read(spark) is None
    bad = publication.publish(rows(spark, 2, 4, -1, None), checks(is_known="amount is null"), max_failed=0.5)
    assert sorted((r.id, r.failed_checks) for r in bad.collect()) == [(2, ["is_positive"]), (3, ["is_known"])]
    assert sorted(r.amount for r in publication.read(spark).collect()) == [2, 4]

    bad = publication.publish(rows(spark, 6, 7, 9), checks(), max_failed=0.5)
    assert [r.failed_checks for r in bad.collect()] == [["is_even"], ["is_even"]]
    assert sorted(r.amount for r in publication.read(spark).collect()) == [2, 4]

    assert publication.publish(rows(spark, 8), checks()).count() == 0
    assert [r.amount for r in publication.read(spark).collect()] == [8]


def test_a_load_that_broke_off_is_not_seen(spark, tmp_path):
    publication = Publication(str(tmp_path))
    publication.publish(rows(spark, 2), checks())
    rows(spark, 100).write.parquet(f"{tmp_path}/versions/version=2")
    assert [r.amount for r in publication.read(spark).collect()] == [2]
    publication.publish(rows(spark, 4), checks())
    assert [r.amount for r in publication.read(spark).collect()] == [4]


def test_an_empty_table_can_be_published(spark, tmp_path):
    publication = Publication(str(tmp_path))
    assert publication.publish(rows(spark, 1).where("false"), checks()).count() == 0
    assert publication.read(spark).columns == ["id", "amount"]
    assert publication.read(spark).count() == 0
