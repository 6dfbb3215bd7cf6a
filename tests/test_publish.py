"""Publishing reports together: replaced as a whole, or not at all."""

import pytest

from tumbler.plans import jobs, publish
from tumbler.session import new_work_dir


def test_publication_replaces_the_last_one_whole(spark):
    target = new_work_dir(spark, "publish-test")
    first = {"a": lambda: spark.range(3), "b": lambda: spark.range(0)}
    assert {tuple(r) for r in publish.publish(spark, first, target).collect()} == {("a", 3), ("b", 0)}
    again = publish.publish(spark, first, target)
    assert {tuple(r) for r in again.collect()} == {("a", 3), ("b", 0)}
    assert publish.published_report(spark, "a", target).count() == 3

    def fail():
        raise ValueError("this report can't be computed")

    with pytest.raises(ValueError):
        publish.publish(spark, {"a": lambda: spark.range(9), "b": fail}, target)
    assert publish.published_report(spark, "a", target).count() == 3
    publish.publish(spark, {"a": lambda: spark.range(5)}, target)
    assert publish.published_report(spark, "a", target).count() == 5


def test_unpublished_report_is_an_error(spark):
    with pytest.raises(LookupError):
        publish.published_report(spark, "a", new_work_dir(spark, "publish-test"))


def test_all_dashboard_reports_are_published(spark, data_root):
    root = f"{data_root}/sf0.001"
    target = new_work_dir(spark, "publish-test")
    days = {"start": "2023-01-01", "end": "2023-12-31"}
    rows = {r.report: r.row_count
            for r in publish.publish_reports(spark, root, "daily", **days, target=target).collect()}
    assert len(rows) == 15
    assert rows["management_summary"] == jobs.management_summary(spark, root, "daily", **days).count()
    assert rows["cumulative_evolution"] == jobs.cumulative_evolution(spark, root, "month",
                                                                     **days).count()
    segments = publish.published_report(spark, "rfm_segments", target)
    assert segments.count() == jobs.rfm_segments(spark, root, as_of="2023-12-31",
                                                 start="2023-01-01").count()


def test_reports_are_published_to_the_same_place_by_default(spark, monkeypatch):
    monkeypatch.setattr(publish, "dashboard_reports", lambda _, root, *args: {"a": lambda: spark.range(root)})
    for rows in (3, 4):
        assert [tuple(r) for r in publish.publish_reports(spark, rows).collect()] == [("a", rows)]
        assert publish.published_report(spark, "a").count() == rows
