"""Plan shape: no Python in report plans, pruned scans, broadcast code lists,
a map-side limit before the dedupe shuffle."""

from tests.conftest import data
from visitstar.operators import keys
from visitstar.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark):
    for job in (jobs.top_visa_types, jobs.visitors_by_gender, jobs.enriched_arrivals,
                jobs.decode_arrival_codes, jobs.visitors_by_destination_state,
                jobs.visitors_by_airline_and_port, jobs.parse_code_lists):
        plan = _plan(job(spark, data("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = _plan(jobs.visitors_by_gender(spark, data("sf0.001")))
    assert "PushedFilters: [IsNotNull(cicid)" in plan
    assert "i94cit" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    plan = _plan(jobs.visitors_by_gender(spark, data("sf0.001")))
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_only_rows_with_a_repeated_id_are_compared_as_a_whole(spark):
    plan = _plan(jobs.duplicate_record_ids(spark, data("sf0.001")))
    compared = plan.split("Exchange hashpartitioning")[-1]
    assert "LeftSemi" in compared and "SortMergeJoin" not in plan


def test_code_lists_are_broadcast(spark):
    plan = _plan(jobs.decode_arrival_codes(spark, data("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 4


def test_each_audit_reads_the_arrivals_once(spark):
    plan = _plan(jobs.audit_dropped_rows(spark, data("sf0.001")))
    assert plan.count("/arrivals.parquet") == 1


def test_enriched_rows_are_shuffled_only_to_drop_repeats(spark):
    plan = _plan(jobs.enriched_arrivals(spark, data("sf0.001")))
    assert plan.count("/arrivals.parquet") == 1
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_code_list_parse_never_gathers_the_text(spark):
    plan = _plan(jobs.parse_code_lists(spark, data("sf0.001")))
    assert "collect_list" not in plan and "concat_ws" not in plan
    # Every line-level window is partitioned by chunk; only the per-chunk
    # carry is ordered as a whole.
    assert "hashpartitioning(__chunk" in plan


def test_visa_reports_by_text_equal_the_star_join(spark):
    from visitstar.plans import reports
    from visitstar.plans.model import ArrivalModel
    for scale in ["sf0.001", "odd"]:
        m = ArrivalModel(spark, data(scale))
        star = reports.top_visa_types(m.fact, m.visa, k=10_000).collect()
        rows = reports.top_visa_types_of_rows(m.fact_rows, k=10_000).collect()
        assert [tuple(r) for r in rows] == [tuple(r) for r in star], scale
        assert len(rows) > 5
        star = sorted(tuple(r) for r in reports.stay_length_by_visa_type(m.fact, m.visa).collect())
        rows = sorted(tuple(r) for r in reports.stay_length_by_visa_type_of_rows(m.fact_rows).collect())
        assert rows == star, scale


def test_appends_read_only_row_groups_that_may_hold_their_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(keys, "RANGE_IDS", 100)
    spark.range(0, 100_000, 1, 10).write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    batch = spark.createDataFrame([(-5,), (20_050,), (20_199,), (99_999,), (None,)], "id long")
    found = keys.possibly_stored(stored, batch, "id")
    assert sorted(r.id for r in found.collect()) == [*range(20_000, 20_200), *range(99_900, 100_000)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(id,20000)" in pushed
    monkeypatch.setattr(keys, "MOST_RANGES", 1)
    assert keys.possibly_stored(stored, batch, "id").count() == 100_000
    assert keys.possibly_stored(stored, batch.limit(0), "id").count() == 0


def test_reports_sort_only_columns_that_can_change_them(spark):
    from visitstar.plans import warehouse as wh
    from visitstar.sources.readers import SourceFolder
    plan = _plan(jobs.birth_year_age_mismatch(spark, data("sf0.001")))
    assert "admnum" not in plan and "dtadfile" not in plan
    # made-up versions of one record that tie in the fact's columns
    row = wh.complete_records(SourceFolder(spark, data("sf0.001")).arrivals()).first().asDict()
    ties = [row | {"i94yr": yr, "i94cit": cit, "i94visa": visa, "dtaddto": until} for yr, cit, visa, until in
            [(2016.0, 5.0, 1.0, "01012016"), (2015.0, 9.0, 3.0, "02012016"), (2015.0, 9.0, 2.0, "03012016")]]
    rows = spark.createDataFrame(ties, SourceFolder(spark, data("sf0.001")).arrivals().schema)
    for column in ("i94yr", "i94cit", "i94visa", "dtaddto"):
        assert wh.kept_arrivals(rows, [column]).first()[column] == wh.kept_arrivals(rows).first()[column]
