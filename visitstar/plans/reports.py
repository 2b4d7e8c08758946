"""Reports over the arrivals fact and its dimensions.

Each report takes DataFrames and returns one.  Where a report joins the fact
to a dimension, the fact is first summed by the join key (a partial
aggregation on the map side), so only one row per key meets the dimension and
the large table is never shuffled or replicated for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitstar.functions.labels import age_band, gender_label, stay_band, visa_category
from visitstar.functions.numbers import floor_int
from visitstar.functions.dates import calendar_parts, days_to_date, parse_mmddyyyy

VISITORS = "number_of_visitors"


def _visitors(col: str = "count"):
    return F.sum(col).cast("bigint").alias(VISITORS)


def total_by(df: DataFrame, keys: list, measure: str = "count") -> DataFrame:
    """Sum a measure per group; keys may be names or named expressions."""
    return df.groupBy(*keys).agg(_visitors(measure))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


# --- labels over the fact ---------------------------------------------------

def visitors_by_gender(fact: DataFrame) -> DataFrame:
    return total_by(fact, [gender_label("gender").alias("gender")])


def visitors_by_gender_as_written(fact: DataFrame) -> DataFrame:
    """Grouped by the raw code, as the original SQL did: each unlabelled code
    gives its own NULL row."""
    return (fact.groupBy(F.col("gender").alias("__code")).agg(_visitors())
            .select(gender_label("__code").alias("gender"), VISITORS))


def visitors_by_age_band(fact: DataFrame) -> DataFrame:
    return total_by(fact, [age_band("age_of_respondent").alias("type_visitor")])


def visitors_by_age_band_and_gender(fact: DataFrame) -> DataFrame:
    return total_by(fact, [age_band("age_of_respondent").alias("type_visitor"),
                           gender_label("gender").alias("gender")])


def stay_days(fact: DataFrame):
    return F.col("depdate") - F.col("arr_dt_cd")


def visitors_by_stay_band(fact: DataFrame) -> DataFrame:
    return fact.groupBy(stay_band(stay_days(fact)).alias("stay_band")).agg(
        F.count("*").alias("records"), _visitors())


def daily_arrivals(fact: DataFrame) -> DataFrame:
    """Visitors per arrival date with a running total in date order.

    The running total runs over one row per date, a set bounded by the
    calendar rather than by the number of arrivals.
    """
    per_day = fact.groupBy("arr_date").agg(F.count("*").alias("records"), _visitors())
    w = Window.orderBy(F.col("arr_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("running_total", F.sum(VISITORS).over(w).cast("bigint"))


def airline_traffic_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("airline", "arr_year", "arr_month").agg(
        F.count_distinct("fltno").alias("flights"), _visitors())


def approx_distinct_flights_by_airline(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct flights per carrier from mergeable HLL sketches.

    A sketch holds exact hashes while a carrier has few flights and at most
    2**lg_k one-byte registers beyond that (about 0.8% standard error at 14),
    and sketches merge map-side, so no carrier's flights meet in one place.
    """
    return fact.groupBy("airline").agg(
        F.count("*").alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("fltno", lg_k)).cast("double").alias("distinct_flights"))


def approx_age_quantiles_by_country(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile age per country from mergeable quantile summaries.

    ``accuracy`` bounds the rank error by rows / accuracy.
    """
    q = F.percentile_approx("age_of_respondent", [0.5, 0.9], accuracy)
    return (fact.filter(F.col("age_of_respondent").isNotNull())
            .groupBy("country_cd").agg(F.count("*").alias("rows"), q.alias("__q"))
            .select("country_cd", "rows", F.col("__q")[0].cast("int").alias("median_age"),
                    F.col("__q")[1].cast("int").alias("p90_age")))


# --- rankings -------------------------------------------------------------

def top_visa_types(fact: DataFrame, visa: DataFrame, k: int = 5) -> DataFrame:
    per_id = fact.groupBy("visa_type_id").agg(_visitors())
    named = per_id.join(visa, "visa_type_id").groupBy("visa_type").agg(
        F.sum(VISITORS).cast("bigint").alias(VISITORS))
    return named.orderBy(F.desc(VISITORS), F.asc("visa_type")).limit(k)


def top_visa_types_of_rows(fact_rows: DataFrame, k: int = 5) -> DataFrame:
    """:func:`top_visa_types` over fact rows that still carry the visa type text.

    A visa dimension built from the same arrivals gives every fact row's type
    exactly one id, and that id names the type back, so grouping by the text
    gives the same totals without building the dimension (a second pass over
    the arrivals) or joining it twice.
    """
    named = fact_rows.groupBy(F.col("visatype").alias("visa_type")).agg(_visitors())
    return named.orderBy(F.desc(VISITORS), F.asc("visa_type")).limit(k)


def busiest_ports_by_month(fact: DataFrame, k: int = 3) -> DataFrame:
    per_port = total_by(fact, ["arr_year", "arr_month", "port_cd"])
    return top_k_per_group(per_port, ["arr_year", "arr_month"],
                           [F.desc(VISITORS), F.asc("port_cd")], k).select(
        "arr_year", "arr_month", "rank", "port_cd", VISITORS)


def top_countries_per_port(fact: DataFrame, k: int = 3) -> DataFrame:
    per_country = total_by(fact, ["port_cd", "country_cd"])
    return top_k_per_group(per_country, ["port_cd"],
                           [F.desc(VISITORS), F.asc_nulls_last("country_cd")], k).select(
        "port_cd", "rank", "country_cd", VISITORS)


def monthly_visitors_by_country_change(fact: DataFrame) -> DataFrame:
    """Monthly visitors per country with the change from the previous calendar month."""
    monthly = total_by(fact, ["country_cd", "arr_year", "arr_month"])
    idx = F.col("arr_year") * 12 + F.col("arr_month")
    w = Window.partitionBy("country_cd").orderBy(idx)
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag(VISITORS).over(w)).otherwise(F.lit(0))
    return monthly.withColumn("previous_visitors", prev.cast("bigint")).withColumn(
        "change", (F.col(VISITORS) - F.col("previous_visitors")).cast("bigint"))


# --- joins to dimensions ----------------------------------------------------

def visitors_by_port_type(fact: DataFrame, ports: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Visitors by port type; unmatched ports drop out unless ``keep_unmatched``."""
    per_port = total_by(fact, ["port_cd"])
    how = "left" if keep_unmatched else "inner"
    joined = per_port.join(ports.select("iata_cd", "port_type"),
                           per_port["port_cd"] == F.col("iata_cd"), how)
    return joined.groupBy("port_type").agg(F.sum(VISITORS).cast("bigint").alias(VISITORS))


def _stay_stats(fact: DataFrame, key: str) -> DataFrame:
    """Trips, total and longest stay per ``key`` over stays of zero days or more."""
    stays = fact.select(key, stay_days(fact).alias("stay")).filter(
        F.col("stay").isNotNull() & (F.col("stay") >= 0))
    return stays.groupBy(key).agg(
        F.count("*").alias("trips"), F.sum("stay").alias("__total"), F.max("stay").alias("__max"))


def stay_length_by_visa_type(fact: DataFrame, visa: DataFrame) -> DataFrame:
    per_id = _stay_stats(fact, "visa_type_id")
    return per_id.join(visa, "visa_type_id").groupBy("visa_type").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        (F.sum("__total") / F.sum("trips")).cast("double").alias("avg_stay_days"),
        F.max("__max").cast("int").alias("max_stay_days"))


def stay_length_by_visa_type_of_rows(fact_rows: DataFrame) -> DataFrame:
    """:func:`stay_length_by_visa_type` over fact rows that still carry the visa
    type text; equal when the dimension comes from the same arrivals (see
    :func:`top_visa_types_of_rows`)."""
    per_type = _stay_stats(fact_rows, "visatype")
    return per_type.select(
        F.col("visatype").alias("visa_type"), F.col("trips").cast("bigint").alias("trips"),
        (F.col("__total") / F.col("trips")).cast("double").alias("avg_stay_days"),
        F.col("__max").cast("int").alias("max_stay_days"))


def visitors_by_month_and_mode(fact: DataFrame, modes: DataFrame) -> DataFrame:
    per_mode = total_by(fact, ["arr_year", "arr_month", "mode_id"])
    # The travel-mode list is a fixed code list of a handful of rows.
    joined = per_mode.join(F.broadcast(modes), "mode_id", "left")
    return joined.groupBy("arr_year", "arr_month", "mode_type").agg(
        F.sum(VISITORS).cast("bigint").alias(VISITORS))


def visitors_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    per_day = total_by(fact, ["arr_dt_cd"])
    joined = per_day.join(calendar.select("arr_dt_cd", "arr_weekday"), "arr_dt_cd")
    return joined.groupBy("arr_weekday").agg(
        F.sum(VISITORS).cast("bigint").alias(VISITORS),
        F.count("*").alias("days")).withColumn(
        "avg_visitors_per_day", F.col(VISITORS) / F.col("days"))


def visitors_by_country_climate(fact: DataFrame, countries: DataFrame) -> DataFrame:
    per_country = total_by(fact, ["country_cd"])
    # One row per country code: the share's denominator is a window over that
    # small set, not over the fact.
    total = F.sum(VISITORS).over(Window.partitionBy())
    return (per_country.join(countries, "country_cd", "left")
            .select("country_cd", "country_nm", "avg_temperature", VISITORS,
                    (F.col(VISITORS) / total).alias("share")))


def visitors_by_destination_state(fact: DataFrame, states: DataFrame,
                                  other_code: str = "99",
                                  other_label: str = "All Other Codes") -> DataFrame:
    """Visitors by destination state; codes outside ``states`` (code, label) go to 'All Other Codes'."""
    per_state = total_by(fact, ["state_cd"])
    listed = F.broadcast(states.select(F.col("code").alias("__code"), F.col("label").alias("__label")))
    joined = per_state.join(listed, per_state["state_cd"] == F.col("__code"), "left")
    code = (F.when(F.col("__code").isNotNull(), F.col("state_cd"))
            .when(F.col("state_cd").isNotNull(), F.lit(other_code)))
    label = (F.when(F.col("__code").isNotNull(), F.col("__label"))
             .when(F.col("state_cd").isNotNull(), F.lit(other_label)))
    return joined.groupBy(code.alias("state_cd"), label.alias("state_name")).agg(
        F.sum(VISITORS).cast("bigint").alias(VISITORS))


def visitors_by_port_state(fact: DataFrame, port_labels: DataFrame) -> DataFrame:
    per_port = total_by(fact, ["port_cd"])
    labels = F.broadcast(port_labels.select(F.col("code").alias("__code"),
                                            F.col("state_cd").alias("port_state")))
    joined = per_port.join(labels, per_port["port_cd"] == F.col("__code"), "left")
    return joined.groupBy("port_state").agg(F.sum(VISITORS).cast("bigint").alias(VISITORS))


def visitors_by_airline_and_port(fact: DataFrame, port_labels: DataFrame) -> DataFrame:
    """Distinct flights, records and visitors per arrival month, carrier and port of entry.

    The fact is first reduced to one row per (month, carrier, port); only those
    rows meet the port code list, a fixed list of a few hundred codes that is
    broadcast.  Ports missing from the list keep NULL place and state.
    """
    per_route = fact.groupBy("arr_year", "arr_month", "airline", "port_cd").agg(
        F.count_distinct("fltno").alias("flights"), F.count("*").alias("records"), _visitors())
    labels = F.broadcast(port_labels.select(F.col("code").alias("__code"),
                                            F.col("place").alias("port_place"),
                                            F.col("state_cd").alias("port_state")))
    return (per_route.join(labels, per_route["port_cd"] == F.col("__code"), "left")
            .select("arr_year", "arr_month", "airline", "port_cd", "port_place", "port_state",
                    "flights", "records", VISITORS))


def visitors_by_state_population(fact: DataFrame, rollup: DataFrame) -> DataFrame:
    per_state = total_by(fact, ["state_cd"])
    joined = per_state.join(
        rollup.select("state_cd", F.col("total_population").alias("state_population")),
        "state_cd", "left")
    per_1000 = F.when(F.col("state_population").isNotNull() & (F.col("state_population") != 0),
                      F.lit(1000.0) * F.col(VISITORS) / F.col("state_population"))
    return joined.select("state_cd", VISITORS, F.col("state_population").cast("bigint"),
                         per_1000.alias("visitors_per_1000"))


def departure_dates(fact: DataFrame) -> DataFrame:
    stay = stay_days(fact)
    return fact.select(
        "cic_id", "arr_date", days_to_date(F.col("depdate")).alias("dep_date"),
        stay.alias("stay_days"),
        F.when(stay.isNotNull(), stay < 0).alias("departs_before_arrival"))


def port_join_coverage(fact: DataFrame, port_codes: DataFrame, ports: DataFrame) -> DataFrame:
    """How much of the visitor total the port report can see."""
    per_port = total_by(fact, ["port_cd"])
    listed = F.broadcast(port_codes.select(F.col("code").alias("__listed")).distinct())
    matched = ports.select(F.col("iata_cd").alias("__matched")).distinct()
    j = (per_port.join(listed, per_port["port_cd"] == F.col("__listed"), "left")
         .join(matched, per_port["port_cd"] == F.col("__matched"), "left"))
    return j.agg(
        F.coalesce(F.sum(VISITORS), F.lit(0)).cast("bigint").alias("total_visitors"),
        F.coalesce(F.sum(F.when(F.col("__listed").isNotNull(), F.col(VISITORS))), F.lit(0))
        .cast("bigint").alias("listed_visitors"),
        F.coalesce(F.sum(F.when(F.col("__matched").isNotNull(), F.col(VISITORS))), F.lit(0))
        .cast("bigint").alias("matched_visitors"),
        F.count_if(F.col("__matched").isNull() & F.col("port_cd").isNotNull())
        .cast("bigint").alias("unmatched_ports"),
    ).select("total_visitors", "listed_visitors", "matched_visitors",
             F.try_divide("matched_visitors", "total_visitors").alias("matched_share"),
             "unmatched_ports")


def referential_integrity_report(fact: DataFrame, relations: dict[str, str],
                                 dimension_keys: DataFrame) -> DataFrame:
    """Per relation: fact rows, rows whose key is NULL or finds no dimension row, and their visitors.

    ``relations`` maps a relation name to its fact column; ``dimension_keys`` holds
    (relation, key as text) of every dimension row.  The fact is read once and
    summed to one row per relation and key before it is shuffled.
    """
    zero = F.lit(0).cast("bigint")
    keys = F.array(*[F.struct(F.lit(name).alias("relation"), F.col(column).cast("string").alias("key"))
                     for name, column in relations.items()])
    used = fact.select(F.lit(1).cast("bigint").alias("rows"), F.col("count").cast("bigint").alias("visitors"),
                       F.inline(keys)).withColumn("listed", F.lit(False))
    listed = dimension_keys.dropna().select("relation", "key", zero.alias("rows"), zero.alias("visitors"),
                                            F.lit(True).alias("listed"))
    # one row per relation, so that an empty fact still reports zeros
    named = fact.sparkSession.createDataFrame([(name,) for name in relations], "relation string").select(
        "relation", F.lit(None).cast("string").alias("key"), zero.alias("rows"), zero.alias("visitors"),
        F.lit(False).alias("listed"))
    per_key = used.unionByName(listed).unionByName(named).groupBy("relation", "key").agg(
        F.sum("rows").alias("rows"), F.sum("visitors").alias("visitors"), F.bool_or("listed").alias("listed"))
    orphan = ~F.col("listed")
    return per_key.groupBy("relation").agg(
        F.sum("rows").alias("fact_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), zero).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("visitors"))), zero).alias("orphan_visitors"))


def enriched_arrivals(fact_rows: DataFrame, countries: DataFrame, modes: DataFrame, ports: DataFrame,
                      rollup: DataFrame) -> DataFrame:
    """One wide row per fact row with the attributes of every dimension.

    The weekday follows from the arrival date and the visa type is on the row
    itself.  The other lookups are many-to-one; given as stored tables, their size
    is known when the join is planned, and small ones are broadcast so that the
    fact is not shuffled again.
    """
    f = fact_rows.select("cic_id", "arr_date", calendar_parts(F.col("arr_date"))["arr_weekday"].alias("arr_weekday"),
                         F.col("visatype").alias("visa_type"), "country_cd", "mode_id", "port_cd", "state_cd",
                         "count")
    j = (f.join(countries.select("country_cd", "country_nm", "avg_temperature"), "country_cd", "left")
         .join(F.broadcast(modes.select("mode_id", "mode_type")), "mode_id", "left")
         .join(ports.select(F.col("iata_cd").alias("port_cd"), "port_type", "port_name"), "port_cd", "left")
         .join(rollup.select("state_cd", F.col("total_population").alias("state_population")),
               "state_cd", "left"))
    return j.select("cic_id", "arr_date", "arr_weekday", "visa_type", "country_nm", "avg_temperature",
                    "mode_type", "port_type", "port_name",
                    F.col("state_population").cast("bigint"), "count")


# --- reports over kept arrival rows ----------------------------------------

def visitors_by_visa_category(kept: DataFrame) -> DataFrame:
    return kept.groupBy(visa_category("i94visa").alias("visa_category")).agg(
        F.sum(floor_int("count")).cast("bigint").alias(VISITORS))


def citizenship_residence_mismatch(kept: DataFrame) -> DataFrame:
    cit, res = floor_int("i94cit"), floor_int("i94res")
    pairs = kept.select(cit.alias("citizenship_cd"), res.alias("residence_cd"),
                        floor_int("count").alias("__count"))
    return (pairs.filter(F.col("citizenship_cd").isNotNull()
                         & (F.col("citizenship_cd") != F.col("residence_cd")))
            .groupBy("citizenship_cd", "residence_cd")
            .agg(F.count("*").alias("records"), F.sum("__count").cast("bigint").alias(VISITORS)))


def overstay_candidates(kept: DataFrame) -> DataFrame:
    until = parse_mmddyyyy("dtaddto")
    departure = days_to_date(floor_int("depdate"))
    rows = kept.select(floor_int("cicid", "bigint").alias("cic_id"), F.col("visatype").alias("visa_type"),
                       until.alias("admitted_until"), departure.alias("departure_date"))
    return rows.filter(F.col("departure_date") > F.col("admitted_until")).withColumn(
        "days_over", F.datediff("departure_date", "admitted_until"))


def birth_year_age_mismatch(kept: DataFrame) -> DataFrame:
    yr, by, age = floor_int("i94yr"), floor_int("biryear"), floor_int("i94bir")
    rows = kept.filter(F.col("i94yr").isNotNull()).select(
        floor_int("cicid", "bigint").alias("cic_id"), age.alias("age_of_respondent"),
        by.alias("birth_year"), yr.alias("extract_year"), (yr - by - age).alias("difference"))
    return rows.filter(~F.col("difference").isin(0, 1))


def visitors_by_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Visitors by world region of residence; countries without a region share a NULL row."""
    named = F.broadcast(regions.select(F.col("code").try_cast("int").alias("country_cd"), "region"))
    per_country = total_by(fact, ["country_cd"]).join(named, "country_cd", "left")  # one row per code
    return per_country.groupBy("region").agg(
        F.coalesce(F.sum(VISITORS), F.lit(0)).cast("bigint").alias(VISITORS))


def visitors_present_by_day(fact: DataFrame) -> DataFrame:
    """Visitors in the country on each day and state, from arrival to departure.

    A stay adds its visitors on the day it begins and takes them away on the day
    after it ends.  Changes are summed per day first, so only days, not stays,
    are counted up in order, and a long stay costs no more than a short one.
    """
    stays = fact.where("arr_dt_cd is not null and depdate is not null and depdate >= arr_dt_cd").select(
        "state_cd", F.coalesce("count", F.lit(0)).cast("bigint").alias("n"),
        F.inline(F.array(F.struct(F.col("arr_dt_cd").alias("day_no"), F.lit(1).alias("sign")),
                         F.struct((F.col("depdate") + 1).alias("day_no"), F.lit(-1).alias("sign")))))
    changes = stays.groupBy("state_cd", "day_no").agg(
        F.sum(F.col("n") * F.col("sign")).alias("visitors"), F.sum("sign").alias("stays"))
    in_order = Window.partitionBy("state_cd").orderBy("day_no")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select("state_cd", "day_no", F.lead("day_no").over(in_order).alias("next_no"),
                           F.sum("visitors").over(until_now).alias("visitors"),
                           F.sum("stays").over(until_now).alias("stays")).where("stays > 0")
    days = F.explode(F.sequence("day_no", F.col("next_no") - 1))
    return spans.select(days.alias("day_no"), "state_cd", "visitors").select(
        days_to_date(F.col("day_no")).alias("day"), "state_cd", F.col("visitors").alias(VISITORS))


# --- reports over raw arrival rows -----------------------------------------

def missing_departure_share(arrivals: DataFrame) -> DataFrame:
    no_dep = F.col("depdate").isNull() | F.isnan("depdate")
    return (arrivals.filter(F.col("visatype").isNotNull()).groupBy("visatype")
            .agg(F.count("*").alias("records"), F.count_if(no_dep).alias("no_departure"))
            .withColumn("share", F.col("no_departure") / F.col("records")))


def late_arrival_records(arrivals: DataFrame) -> DataFrame:
    yr, mon = floor_int("i94yr"), floor_int("i94mon")
    arrival = days_to_date(floor_int("arrdate"))
    month_start = F.when(mon.between(1, 12), F.make_date(yr, mon, F.lit(1)))
    rows = arrivals.select(yr.alias("extract_year"), mon.alias("extract_month"),
                           arrival.alias("arrival"), month_start.alias("month_start"))
    late = rows.filter(F.col("arrival").isNotNull() & F.col("month_start").isNotNull()
                       & (F.col("arrival") < F.col("month_start")))
    return late.groupBy("extract_year", "extract_month").agg(
        F.count("*").alias("late_rows"), F.min("arrival").alias("earliest_arrival"),
        F.max(F.datediff("month_start", "arrival")).alias("max_days_early"))

