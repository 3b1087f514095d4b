"""Column promises and the expectation suite, with checks of the caller's own."""

from faultline.operators import quality
from faultline.operators.quality import ColumnTests
from faultline.plans import operations, tools


def test_column_tests_count_failures(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 9), (None, 9), ("c", 9)], "name string, parent int")
    promised = {"rows": ColumnTests(not_null=["name", "parent"], unique=["name"], accepted={"name": ["a"]}, references={"parent": ("parents", "id")}),
                "parents": ColumnTests(unique=["id"])}
    found = quality.run_column_tests({"rows": rows, "parents": spark.range(1, 4)}, promised).collect()
    assert {(r.model, r.column_name, r.test): r.failed_count for r in found} == {
        ("rows", "name", "not_null"): 2, ("rows", "parent", "not_null"): 1, ("rows", "name", "unique"): 1, ("rows", "name", "accepted_values"): 2,
        ("rows", "parent", "relationships"): 3, ("parents", "id", "unique"): 0}
    assert all(r.success == (r.failed_count == 0) for r in found)


def test_models_keep_most_promises(spark, sf_dir):
    found = {(r.model, r.column_name, r.test): r.failed_count for r in operations.model_column_tests(spark, sf_dir).collect()}
    assert len(found) == sum(len(t.not_null) + len(t.unique) + len(t.accepted) + len(t.references) for t in operations.PROMISED.values())
    raw = operations.read_table(spark, sf_dir, "landed_incidents")
    assert found["incidents", "server_id", "not_null"] == raw.where("server_id is null").count() > 0
    assert found["fct_incidents", "incident_id", "unique"] == raw.groupBy("incident_id").count().where("count > 1").count() > 0
    assert found["stg_incidents", "incident_id", "unique"] == found["fct_incidents", "incident_id", "relationships"] == 0


def test_custom_expectations_join_the_suite(spark, sf_dir):
    custom = {"metadata_present": "metadata is null", "cpu_below_50": "cpu_percent >= 50"}
    found = {r.name: r.failed_count for r in operations.run_quality_suite(spark, sf_dir, custom=custom).collect()}
    assert len(found) == 10
    assert found["metadata_present"] == 0
    assert found["cpu_below_50"] == operations.read_table(spark, sf_dir, "landed_incidents").where("cpu_percent >= 50").count() > 0


def test_jobs_take_parameters(spark, sf_dir):
    history = tools.incident_history(spark, sf_dir, server_id="APP-001", days=30)
    assert history.count() > 0
    rows = tools.query_incidents(spark, sf_dir, region="Tokyo", event_type="cpu_spike", date_range="3 days").collect()
    assert {r.event_type for r in rows} == {"cpu_spike"}
