"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame.

Products that are delivered as files (the extracts and reports) are written
as CSV with a header into a fresh run folder below the storage root, and the
returned rows are those read back from the written files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.functions import labels as L
from audiencelens.operators import categorize as cat
from audiencelens.operators import (
    cleaning,
    clustering,
    cohorts,
    coverage,
    linking,
    personas,
    profiling,
    reach,
    sessions,
    share,
    trends,
)
from audiencelens.plans.workload import Workload
from audiencelens.runtime import new_run_folder
from audiencelens.sources import anonymous
from audiencelens.sources.sinks import export_extract
from audiencelens.sources.tables import Tables


def _export(spark: SparkSession, name: str, df: DataFrame, compression: str = "none") -> DataFrame:
    return export_extract(df, f"{new_run_folder(spark, 'extracts')}/{name}", compression)


# Sources and cleaning ------------------------------------------------------

def drop_bot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events: one row per event id, without views of suspected bots."""
    return Workload(spark, tables_dir).clean_events


def flag_excluded_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors with the ``exclude`` flag for default cohorts."""
    return Workload(spark, tables_dir).flagged_visitors


def linked_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of visitors with common devices or practitioner numbers."""
    w = Workload(spark, tables_dir)
    return linking.linked_visitors(w.visitors, w.clean_views)


def event_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the data problems of raw page views, one row per check."""
    t = Tables(spark, tables_dir)
    return cleaning.event_validation_report(t.web_events, t.visitors, t.devices)


def anonymous_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymous sessions per root and day; unparseable rows are quarantined
    into the run folder."""
    t = Tables(spark, tables_dir)
    anonymous.anonymous_quarantine(t.unknown_traffic).write.parquet(
        f"{new_run_folder(spark, 'anonymous_daily')}/quarantine"
    )
    return anonymous.anonymous_daily(t.unknown_traffic)


def anonymous_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time anonymous traffic per taxonomy row, by root."""
    t = Tables(spark, tables_dir)
    return anonymous.anonymous_totals(t.unknown_traffic, t.url_categories)


def specialty_universe_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole and tagged population per practitioner type and group."""
    return Workload(spark, tables_dir).universe


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each practitioner type's population with a known identity."""
    return reach.universe_coverage(Workload(spark, tables_dir).universe)


# URL classification --------------------------------------------------------

def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean URL and root of every distinct event and taxonomy URL."""
    t = Tables(spark, tables_dir)
    return cat.normalize_urls(t.web_events, t.url_categories)


def ambiguous_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roots shared by several deduplicated taxonomy rows."""
    return cat.ambiguous_roots(Tables(spark, tables_dir).url_categories)


def categorize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events with the labels of their matching taxonomy rows."""
    return Workload(spark, tables_dir).categorized


def category_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of categorized rows that received a taxonomy row."""
    return cat.category_match_rate(Workload(spark, tables_dir).categorized)


def exact_url_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of an exact URL join of clean page views to the taxonomy."""
    w = Workload(spark, tables_dir)
    return cat.exact_url_match_rate(w.clean_events, w.tables.url_categories)


def explode_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridges from taxonomy rows to their disease categories and diseases."""
    return Workload(spark, tables_dir).bridges


def taxonomy_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a taxonomy revision changes, and how much traffic that concerns."""
    w = Workload(spark, tables_dir)
    return coverage.taxonomy_changes(w.tables.taxonomy_revision, w.tables.url_categories, w.clean_events)


def taxonomy_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visited sites that the taxonomy lacks, with their traffic."""
    w = Workload(spark, tables_dir)
    return coverage.unlisted_sites(w.clean_events, w.tables.unknown_traffic, w.tables.url_categories)


def site_lookup(spark: SparkSession, tables_dir: str, term: str = "hcp", match: str = "contains") -> DataFrame:
    """Where a term occurs among listed, visited and anonymous sites."""
    t = Tables(spark, tables_dir)
    return coverage.find_sites(term, t.url_categories, t.web_events, t.unknown_traffic, match)


# Sessions and personas -----------------------------------------------------

def tag_use_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized events with three use-case labels."""
    return Workload(spark, tables_dir).tagged


def add_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of each distinct dated page view."""
    t = Tables(spark, tables_dir)
    return sessions.add_calendar(t.one_of_each(t.web_events))


def aggregate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session of a listed visitor."""
    return Workload(spark, tables_dir).sessions


def use_case_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor, sessions by use case and their shares."""
    return Workload(spark, tables_dir).use_case_mix


def persona_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persona per visitor, written as a CSV extract."""
    return _export(spark, "personas", Workload(spark, tables_dir).personas)


def persona_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest share of each kind within each persona."""
    return personas.persona_bounds(Workload(spark, tables_dir).personas)


def rotate_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use-case shares rotated onto the plane of the persona triangle."""
    return personas.rotate_mix(Workload(spark, tables_dir).use_case_mix)


def mix_by_specialty_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use-case shares with a coarse clinical group."""
    w = Workload(spark, tables_dir)
    return personas.mix_by_specialty_group(w.use_case_mix, w.visitors)


def engagement_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadth and depth segments per visitor."""
    return personas.engagement_segments(Workload(spark, tables_dir).session_firsts)


def engagement_segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of visitors in each breadth and depth segment (one row)."""
    return personas.segment_shares(personas.engagement_segments(Workload(spark, tables_dir).session_firsts))


def behavior_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each branded kind of site per visitor, its breadth and volume, and the
    behavior group of heavy users. Each group's size and mean sessions are written as CSV."""
    w = Workload(spark, tables_dir)
    segments = w.materialized(personas.branded_segments(w.session_firsts))
    groups = clustering.behavior_groups(segments.filter("heavy = 1"), list(personas.BRANDED_COUNTS))
    rows = w.materialized(segments.join(groups, on="dg_id", how="left").select(*segments.columns, "cluster"))
    profile = rows.filter("heavy = 1").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("total_sessions").alias("mean_sessions")
    )
    _export(spark, "behavior_groups", profile)
    return rows


def persona_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How visitors move between personas from one quarter to the next."""
    w = Workload(spark, tables_dir)
    return personas.persona_shifts(w.session_firsts, L.quarter_labels(w.cuts, w.last_quarter))


def session_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session table with visitor attributes and persona, as compressed CSV."""
    w = Workload(spark, tables_dir)
    return _export(spark, "sessions", _session_table(w, _personas_of_sessions(w)), compression="gzip")


def _personas_of_sessions(w: Workload) -> DataFrame:
    return personas.assign_personas(personas.use_case_mix(w.stored_sessions), w.visitors)


def _session_table(w: Workload, visitor_personas: DataFrame) -> DataFrame:
    attrs = w.visitors.select("dg_id", "npi_number", "primary_specialty", "primary_specialty_group")
    return (
        w.stored_sessions.join(visitor_personas.select("dg_id", "persona"), on="dg_id", how="inner")
        .join(attrs, on="dg_id", how="inner")
        .select(
            "session_id", "timestamp", "dg_id", "npi_number", "primary_specialty",
            "primary_specialty_group", "site_category", "site_sub_category", "disease_category",
            "disease", "pharma_firm", "use_case", "page_views", "persona",
        )
    )


def session_use_case_report(spark: SparkSession, tables_dir: str, scheme: str = "branded") -> DataFrame:
    """What sessions are for under each scheme, mixed visits shown as such. The
    session table, with its first row's use case under ``scheme``, is written as CSV."""
    w = Workload(spark, tables_dir)
    rows = w.materialized(sessions.sessions_with_use_cases(w.tagged, w.visitors))
    finer = sessions.tag_use_cases(rows.drop("use_case")).withColumn("use_case", F.col(sessions.SCHEMES[scheme]))
    _export(spark, "sessions_by_use_case", finer.drop("use_case_four", "use_case_branded", *sessions.SCHEMES))
    return sessions.use_case_report(rows)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four dashboard extracts in one run, and profile all their columns."""
    w = Workload(spark, tables_dir)
    visitor_personas = w.materialized(_personas_of_sessions(w))
    written = {
        "visitor_summary_extract": _export(spark, "visitor_summary", w.visitor_summary()),
        "session_extract": _export(spark, "sessions", _session_table(w, visitor_personas), compression="gzip"),
        "persona_extract": _export(spark, "personas", visitor_personas),
        "monthly_auth_share_extract": _export(spark, "monthly_auth_share", w.monthly_share),
    }
    profiles = [profiling.column_profile(df).select(F.lit(name).alias("extract_name"), "*") for name, df in written.items()]
    return reduce(DataFrame.unionByName, profiles)


def use_case_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per heavy visitor, session counts per use-case label."""
    return clustering.use_case_vectors(Workload(spark, tables_dir).session_firsts)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors, computed once for jobs that go over them several times."""
    w = Workload(spark, tables_dir)
    return w.materialized(clustering.use_case_vectors(w.session_firsts))


def cluster_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means behavior clusters of heavy visitors."""
    return clustering.cluster_visitors(_vectors(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean sessions and example members per behavior cluster."""
    return clustering.cluster_profile(clustering.cluster_visitors(_vectors(spark, tables_dir)))


def project_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two principal components of the heavy visitors' count vectors."""
    return clustering.project_pca(_vectors(spark, tables_dir))


# Cohorts and visitor benchmarks --------------------------------------------

def select_cohort(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """Cohort visitors with their number of clean events."""
    w = Workload(spark, tables_dir)
    return cohorts.select_cohort(w.flagged_visitors, w.tables.target_npis, w.clean_events, list_name)


def sample_cohort(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42,
                  filter: str | None = None) -> DataFrame:
    """A reproducible random sample of visitors with an NPI."""
    return cohorts.sample_cohort(Tables(spark, tables_dir).visitors, n, seed, filter)


def flag_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active flag of every visitor."""
    return Workload(spark, tables_dir).activity


def visit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days per month and band of each active listed visitor."""
    return Workload(spark, tables_dir).visit_frequency


def frequency_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of each active listed visitor per custom quarter."""
    w = Workload(spark, tables_dir)
    return cohorts.frequency_by_quarter(w.visitor_days, w.end_date, w.cuts, w.last_quarter)


def frequency_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of each active listed visitor per month of the data."""
    w = Workload(spark, tables_dir)
    return cohorts.frequency_by_month(w.visitor_days, w.months)


def urls_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distinct URLs per session of each listed visitor."""
    return Workload(spark, tables_dir).urls_per_session


def visitor_summary_extract(spark: SparkSession, tables_dir: str,
                            list_name: str | None = None) -> DataFrame:
    """The visitor summary of a cohort, written as CSV."""
    w = Workload(spark, tables_dir)
    return _export(spark, "visitor_summary", w.visitor_summary(list_name))


def visitor_summary_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor summary of every target list at once, written as CSV."""
    return _export(spark, "visitor_summary_by_list", Workload(spark, tables_dir).visitor_summary_by_list())


def random_view_cohort(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Visitor summary of the practitioners behind a few page views drawn at random,
    written as CSV."""
    w = Workload(spark, tables_dir)
    cohort = w.materialized(cohorts.visitors_of_random_views(w.clean_events, w.visitors, n, seed))
    summary = w.summary_of(cohort)
    return _export(spark, "random_view_cohort", summary.select(
        *cohorts.VISITOR_ATTRIBUTES, "has_event", "sessions_per_month", "frequency_category", "urls_per_session"
    ))


def content_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of site and disease areas that each visit-frequency band looks at."""
    w = Workload(spark, tables_dir)
    visits = w.visits({"sites": F.collect_set("url_category_id")})
    labels = cohorts.site_labels(w.tables.url_categories, w.bridges)
    return cohorts.content_by_frequency(visits, w.materialized(w.frequency_of(visits)), labels)


def target_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practitioners whose reading is like that of each target list's members."""
    w = Workload(spark, tables_dir)
    visits = w.visits({"sites": F.collect_set("url_category_id")})
    areas = cohorts.site_labels(w.tables.url_categories, w.bridges).filter("kind = 'disease_category'")
    return cohorts.target_lookalikes(cohorts.sessions_by_label(visits, areas), w.flagged_visitors, w.tables.target_npis)


def cohort_overview(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """One-row summary of a cohort's visitor summary."""
    w = Workload(spark, tables_dir)
    return cohorts.cohort_overview(w.visitor_summary(list_name, with_personas=False))


def specialty_frequency(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """Visit frequency per specialty with enough active visitors."""
    w = Workload(spark, tables_dir)
    return cohorts.specialty_frequency(w.visitor_summary(list_name, False))


def favorite_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favorite site category and disease category of each visitor."""
    w = Workload(spark, tables_dir)
    return cohorts.favorite_category(w.categorized_views, w.visitors)


def visitor_interest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency, depth and favorites per active visitor, as CSV."""
    w = Workload(spark, tables_dir)
    visits = w.visits(cohorts.session_labels())
    rows = cohorts.visitor_interest(w.frequency_of(visits), cohorts.session_depth(visits), cohorts.favorite_labels(visits), w.visitors)
    return _export(spark, "visitor_interest", rows)


def cohort_event_extract(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """Categorized page views of a cohort with visitor attributes, as compressed CSV."""
    w = Workload(spark, tables_dir)
    # A bot's views don't count, so bots leave the cohort, which is shorter.
    cohort = w.cohort(list_name).join(cleaning.bot_ids(w.visitors), on="dg_id", how="left_anti")
    rows = cohorts.cohort_event_extract(w.events_of(cohort), cohort, w.tables.url_categories)
    return _export(spark, "cohort_events", rows, compression="gzip")


def target_list_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach, activity and persona split of each target list."""
    w = Workload(spark, tables_dir)
    visits = w.visits({"first": sessions.first_view()}, ambiguous="first")
    own = w.listed(sessions.use_cases_of_sessions(visits))
    return cohorts.target_list_engagement(
        w.tables.target_npis, w.visitors, cohorts.flag_activity(w.visitors, visits), own,
        personas.persona_labels(personas.use_case_mix(own)),
    )


# Authenticated share, peers and reach --------------------------------------

def pharma_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified and authenticated sessions per pharma site and day."""
    return Workload(spark, tables_dir).pharma_daily


def daily_auth_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily identified plus anonymous sessions and the authenticated share."""
    return Workload(spark, tables_dir).daily_share


def monthly_auth_share_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly authenticated share per pharma taxonomy row, as CSV."""
    return _export(spark, "monthly_auth_share", Workload(spark, tables_dir).monthly_share)


def auth_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authenticated share of each pharma site from month to month, written as CSV."""
    w = Workload(spark, tables_dir)
    daily = share.daily_auth_share(w.pharma_daily, w.anonymous_daily, missing_unknown="zero")
    return _export(spark, "auth_share_trend", share.auth_share_trend(daily, w.tables.url_categories))


def site_auth_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time authenticated share of page views per pharma site."""
    return Workload(spark, tables_dir).site_share


def site_auth_share_by_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time authenticated share of pharma page views per site root."""
    w = Workload(spark, tables_dir)
    return share.site_auth_share_by_root(w.categorized, w.visitors)


def auth_share_rollup(spark: SparkSession, tables_dir: str, firm: str | None = None) -> DataFrame:
    """Monthly share rolled up by firm, by disease category and by site."""
    w = Workload(spark, tables_dir)
    monthly = w.materialized(w.monthly_share)
    parts = [share.auth_share_rollup(monthly, d, firm if d == "url" else None)
             for d in ("pharma_firm", "disease_category", "url")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def overall_auth_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of the monthly share table."""
    return share.overall_auth_share(Workload(spark, tables_dir).monthly_share)


def disease_auth_monthly_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share per disease category and per disease; one CSV per kind."""
    w = Workload(spark, tables_dir)
    rows = share.disease_auth_monthly(w.materialized(w.monthly_share), w.bridges)
    folder = new_run_folder(spark, "extracts")
    export_extract(rows.filter(F.col("kind") == "disease_category"), f"{folder}/disease_category")
    export_extract(rows.filter(F.col("kind") == "disease"), f"{folder}/disease")
    from audiencelens.sources.sinks import read_extract

    return read_extract(spark, f"{folder}/disease_category", rows.schema).unionByName(
        read_extract(spark, f"{folder}/disease", rows.schema)
    )


def peer_benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pharma site, its share beside its category's and diseases', as CSV."""
    w = Workload(spark, tables_dir)
    return _export(spark, "peer_benchmark", share.peer_benchmark(w.materialized(w.site_share)))


def peer_benchmark_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pharma site, its monthly series stacked with its peers' series."""
    w = Workload(spark, tables_dir)
    return share.peer_benchmark_monthly(w.materialized(w.monthly_share), w.bridges)


def leave_one_out_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pharma site, the pooled share of the other sites of its category."""
    return share.leave_one_out_peers(Workload(spark, tables_dir).site_share)


def reach_by_site_extract(spark: SparkSession, tables_dir: str, monthly: bool = True) -> DataFrame:
    """Distinct practitioners per pharma site, group and month, as CSV."""
    w = Workload(spark, tables_dir)
    rows = reach.reach_by_site(w.categorized_views, w.visitors, w.tables.url_categories, w.universe, monthly)
    return _export(spark, "reach_by_site", rows)


def reach_by_firm_extract(spark: SparkSession, tables_dir: str, monthly: bool = True) -> DataFrame:
    """Distinct practitioners per pharma firm, group and month, as CSV."""
    w = Workload(spark, tables_dir)
    return _export(spark, "reach_by_firm", reach.reach_by_firm(w.categorized_views, w.visitors, w.universe, monthly))


def approx_reach_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct practitioners per pharma site, group and month."""
    w = Workload(spark, tables_dir)
    return reach.approx_reach_by_site(w.categorized_views, w.visitors, w.tables.url_categories)


def firm_audience_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persona mix of each pharma firm's identified audience."""
    w = Workload(spark, tables_dir)
    visits = w.visits({"first": sessions.first_view(), "firms": reach.pharma_firms()})
    audience = visits.select(F.explode("firms").alias("pharma_firm"), "dg_id").distinct()
    own = w.listed(sessions.use_cases_of_sessions(visits))
    return reach.firm_audience_personas(audience, personas.persona_labels(personas.use_case_mix(own)))


def audience_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a pharma firm's monthly audience that it reaches again later."""
    w = Workload(spark, tables_dir)
    months = w.categorized_views.filter(F.col("timestamp").isNotNull()).groupBy("dg_id", F.trunc("timestamp", "month").alias("month"))
    return reach.audience_retention(w.materialized(months.agg(reach.pharma_firms().alias("firms"))), w.visitors)


def firm_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practitioners whom both of two pharma firms reach."""
    w = Workload(spark, tables_dir)
    return reach.firm_overlap(w.categorized_views, w.visitors)


# Trends and profiling ------------------------------------------------------

def firm_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions credited to each pharma firm per day."""
    return trends.firm_sessions_daily(Workload(spark, tables_dir).categorized_views)


def firm_sessions_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions credited to each pharma firm per custom quarter."""
    w = Workload(spark, tables_dir)
    return trends.firm_sessions_quarterly(w.categorized_views, w.cuts, w.last_quarter)


def pharma_traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors viewed just before they reached each pharma firm's sites."""
    w = Workload(spark, tables_dir)
    return trends.traffic_sources(w.clean_views, w.tables.url_categories)


def sessions_by_time_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per hour of day and per weekday."""
    return trends.sessions_by_time_slot(Workload(spark, tables_dir).clean_views)


def platform_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors per device platform."""
    w = Workload(spark, tables_dir)
    return trends.platform_breakdown(w.clean_events, w.tables.devices)


def device_trend(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Mobile against desktop activity per month (or ISO week)."""
    w = Workload(spark, tables_dir)
    return trends.device_trend(w.clean_views, w.tables.devices, grain)


def top_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The hosts with the most distinct sessions."""
    return trends.top_hosts(Workload(spark, tables_dir).clean_views, k)


def approx_top_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The hosts with the most sessions by approximate distinct counts."""
    return trends.approx_top_hosts(Workload(spark, tables_dir).clean_views, k)


def sessions_per_visitor_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors, sessions and their ratio per specialty."""
    w = Workload(spark, tables_dir)
    return trends.sessions_per_visitor_by_specialty(w.clean_views, w.visitors)


def content_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions by content labels, five breakdowns stacked."""
    w = Workload(spark, tables_dir)
    return trends.content_breakdown(sessions.tag_use_cases(w.categorized_views), w.visitors)


def specialty_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each specialty's share of the visitors with an NPI."""
    return profiling.specialty_share(Tables(spark, tables_dir).visitors)


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-null visitor values per designation."""
    return profiling.column_completeness(Tables(spark, tables_dir).visitors)


def value_counts(spark: SparkSession, tables_dir: str, k: int | None = 10, product: str = "visitors",
                 column: str = "primary_specialty", group: str | None = "professional_designation") -> DataFrame:
    """Most frequent values of a column of any table or product, by default the
    top specialties per professional designation."""
    return profiling.value_counts(Workload(spark, tables_dir).product(product), column, group, k)


def activity_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of active visitors by designation and by graduation year."""
    w = Workload(spark, tables_dir)
    return profiling.activity_rate(w.activity, w.visitors, "designation").unionByName(
        profiling.activity_rate(w.activity, w.visitors, "grad_year")
    )


def volume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-view sessions and visitors ranked by volume."""
    return profiling.volume_ranking(Workload(spark, tables_dir).clean_events)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 10, product: str = "use_case_mix",
              column: str = "total_sessions") -> DataFrame:
    """Histogram of a numeric column of any table or product, by default of the
    sessions per visitor."""
    w = Workload(spark, tables_dir)
    return profiling.histogram(w.materialized(w.product(product).select(column)), column, bins)


def describe_column(spark: SparkSession, tables_dir: str, product: str = "use_case_mix",
                    column: str = "total_sessions") -> DataFrame:
    """Summary statistics of a numeric column of any table or product, by default
    of the sessions per visitor."""
    return profiling.describe_column(Workload(spark, tables_dir).product(product), column)


def describe_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of the clean events and the date 90 days in."""
    return profiling.date_range(Workload(spark, tables_dir).clean_views)


def approx_describe_column(spark: SparkSession, tables_dir: str, product: str = "sessions",
                           column: str = "page_views") -> DataFrame:
    """Approximate summary of a numeric column, by default of the page views per
    session."""
    return profiling.approx_describe_column(Workload(spark, tables_dir).product(product), column)


def lookup_rows(spark: SparkSession, tables_dir: str, dg_id: str | None = None) -> DataFrame:
    """One visitor's timeline; by default the visitor with the most views."""
    w = Workload(spark, tables_dir)
    if dg_id is None:
        top = (
            w.clean_events.filter(F.col("dg_id").isNotNull())
            .groupBy("dg_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "dg_id").limit(1).first()
        )
        dg_id = top.dg_id if top else ""
    # Filtered first: the scan then reads one visitor's views.
    clean = cleaning.drop_bot_views(w.tables.one_of_each(w.tables.web_events.filter(F.col("dg_id") == dg_id)), w.visitors)
    return profiling.lookup_rows(sessions.tag_use_cases(cat.categorize_events(clean, w.tables.url_categories)), dg_id)
