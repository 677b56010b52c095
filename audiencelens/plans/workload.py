"""Shared derived tables of one input folder, built lazily and once.

Jobs ask a :class:`Workload` for clean events, categorized events, sessions,
personas and the other intermediate products; each is a lazy DataFrame, so a
job only computes what its final plan needs.

Two views of the page views exist. ``clean_events`` holds one row per event
id and feeds products that count rows (page views, session sizes, events per
visitor). ``clean_views`` keeps repeated deliveries, which are exact copies,
and feeds products that count distinct things or pick a first row by event
id: their results are the same, and they skip the dedupe shuffle of the fact
table, the most expensive step of a job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.functions import labels as L
from audiencelens.operators import categorize as cat
from audiencelens.operators import cleaning, cohorts, personas, sessions, share
from audiencelens.operators.reach import specialty_universe_load
from audiencelens.runtime import fits_broadcast, materialized
from audiencelens.sources.anonymous import anonymous_daily
from audiencelens.sources.tables import Tables
from audiencelens.sources.taxonomy import explode_diseases


class Workload:
    def __init__(self, spark: SparkSession, tables_dir: str, cuts=L.QUARTER_CUTS,
                 last_quarter: str = L.LAST_QUARTER):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.cuts = cuts
        self.last_quarter = last_quarter

    def product(self, name: str) -> DataFrame:
        """An input table or a derived product, by its name here."""
        return getattr(self if hasattr(type(self), name) else self.tables, name)

    @cached_property
    def visitors(self) -> DataFrame:
        return self.tables.visitors

    @cached_property
    def flagged_visitors(self) -> DataFrame:
        return cleaning.flag_excluded_visitors(self.visitors)

    @cached_property
    def clean_events(self) -> DataFrame:
        return cleaning.drop_bot_views(self.tables.one_of_each(self.tables.web_events), self.visitors)

    @cached_property
    def clean_views(self) -> DataFrame:
        return cleaning.drop_bot_views(self.tables.web_events, self.visitors)

    @cached_property
    def categorized(self) -> DataFrame:
        return cat.categorize_events(self.clean_events, self.tables.url_categories)

    @cached_property
    def categorized_views(self) -> DataFrame:
        """Categorized views with repeated deliveries kept (see module doc)."""
        return cat.categorize_events(self.clean_views, self.tables.url_categories)

    @cached_property
    def tagged(self) -> DataFrame:
        return sessions.tag_use_cases(self.categorized)

    @cached_property
    def sessions(self) -> DataFrame:
        return sessions.aggregate_sessions(
            self.tagged, self.visitors, self.cuts, self.last_quarter, url_categories=self.tables.url_categories
        )

    @cached_property
    def stored_sessions(self) -> DataFrame:
        """The sessions, computed once for jobs that go over them several times."""
        return self.materialized(self.sessions)

    @cached_property
    def session_firsts(self) -> DataFrame:
        """Sessions with their first row's labels, from the views with copies
        kept: right for everything but the page count."""
        tagged = sessions.tag_use_cases(self.categorized_views)
        return sessions.aggregate_sessions(
            tagged, self.visitors, self.cuts, self.last_quarter, url_categories=self.tables.url_categories
        ).drop("page_views")

    @cached_property
    def use_case_mix(self) -> DataFrame:
        return personas.use_case_mix(self.session_firsts)

    @cached_property
    def personas(self) -> DataFrame:
        return personas.assign_personas(self.use_case_mix, self.visitors)

    @cached_property
    def active_days(self) -> DataFrame:
        """Every visitor's active days, computed once: one narrow read of the
        page views gives the span of the data and all frequency bands."""
        return self.materialized(cohorts.active_days(self.clean_views))

    @cached_property
    def span(self) -> tuple[dt.date | None, dt.date | None]:
        """First and last date of all clean events."""
        row = self.active_days.agg(F.min("dt"), F.max("dt")).first()
        return row[0], row[1]

    @property
    def end_date(self) -> Column:
        return F.lit(self.span[1]).cast("date")

    @property
    def months(self) -> list[tuple[int, int]]:
        return [] if self.span[0] is None else cohorts.month_span(*self.span)

    def listed(self, per_visitor: DataFrame) -> DataFrame:
        """Rows of visitors that have a visitors row. For tables that are
        aggregated by visitor already, so that a busy one is a few rows. An inner
        join, as Spark would move a semi join below the aggregate."""
        return per_visitor.join(self.visitors.select("dg_id").distinct(), on="dg_id", how="inner")

    @cached_property
    def visitor_days(self) -> DataFrame:
        return self.listed(self.active_days)

    @cached_property
    def visit_frequency(self) -> DataFrame:
        return cohorts.visit_frequency(self.visitor_days, self.end_date)

    @cached_property
    def urls_per_session(self) -> DataFrame:
        return self.listed(cohorts.urls_per_session(self.clean_views))

    @cached_property
    def activity(self) -> DataFrame:
        return cohorts.flag_activity(self.visitors, self.clean_views)

    @cached_property
    def anonymous_daily(self) -> DataFrame:
        return anonymous_daily(self.tables.unknown_traffic)

    @cached_property
    def pharma_daily(self) -> DataFrame:
        return share.pharma_daily_activity(self.categorized_views, self.visitors, self.tables.url_categories)

    @cached_property
    def daily_share(self) -> DataFrame:
        return share.daily_auth_share(self.pharma_daily, self.anonymous_daily)

    @cached_property
    def monthly_share(self) -> DataFrame:
        return share.monthly_auth_share(self.daily_share, self.tables.url_categories)

    @cached_property
    def site_share(self) -> DataFrame:
        return share.site_auth_share(self.categorized, self.visitors)

    @cached_property
    def bridges(self) -> DataFrame:
        return explode_diseases(self.tables.url_categories)

    @cached_property
    def universe(self) -> DataFrame:
        return specialty_universe_load(self.tables.specialty_universe)

    def cohort(self, list_name: str | None = None) -> DataFrame:
        return cohorts.cohort_visitors(self.flagged_visitors, self.tables.target_npis, list_name)

    def materialized(self, df: DataFrame) -> DataFrame:
        """See :func:`audiencelens.runtime.materialized`."""
        return materialized(df)

    def events_of(self, ids: DataFrame) -> DataFrame:
        """Page views without repeats, those of the given visitors among them. When these
        are few, only theirs are kept, before repeats are removed."""
        views = self.tables.web_events
        if fits_broadcast(ids):
            views = views.join(F.broadcast(ids.select("dg_id")), on="dg_id", how="left_semi").select(views.columns)
        return self.tables.one_of_each(views)

    def visits(self, more: Mapping[str, Column] | None = None, ids: DataFrame | None = None,
               ambiguous: str = "all") -> DataFrame:
        """All visits (see :func:`cohorts.session_visits`), from one read of the page
        views. ``more`` may use the labels and use cases of the views; with ``ambiguous``
        as "first", those of one site for each view, which is enough for their first view.

        With ``ids`` that can be broadcast, only those visitors' views are kept apart;
        all others tell no more than the dates of the data.
        """
        views = self.clean_views
        if ids is not None and fits_broadcast(ids):
            own = ids.select("dg_id").distinct().withColumn("_own", F.lit(True))
            marked = views.join(F.broadcast(own), on="dg_id", how="left")
            views = marked.select([
                F.when(F.col("_own"), F.col(c)).alias(c) if c in ("dg_id", "session_id", "url") else F.col(c) for c in views.columns
            ])
        if more:
            views = sessions.tag_use_cases(cat.categorize_events(views, self.tables.url_categories, ambiguous=ambiguous))
        return self.materialized(cohorts.session_visits(views, more))

    def frequency_of(self, visits: DataFrame) -> DataFrame:
        """Visit frequency of the visitors of all visits, up to the last date of the data."""
        last = visits.agg(F.max(F.array_max("days"))).first()[0]
        return self.listed(cohorts.visit_frequency(cohorts.days_of(visits).filter(F.col("dg_id").isNotNull()), F.lit(last).cast("date")))

    def summary_of(self, cohort: DataFrame) -> DataFrame:
        """The visitor summary of any rows of the visitors table, without personas."""
        return self._summary(cohort, cohort.select("dg_id"), False)

    def _summary(self, cohort: DataFrame, members: DataFrame, with_personas: bool) -> DataFrame:
        visits = self.visits({"first": sessions.first_view()} if with_personas else None, members, "first")
        own = None
        if with_personas:
            # Views of a shared session by someone else don't count.
            own = personas.persona_labels(personas.use_case_mix(sessions.sessions_of(visits, members), members.columns))
        first, last = visits.agg(F.min(F.array_min("days")), F.max(F.array_max("days"))).first()
        months = [] if first is None else cohorts.month_span(first, last)
        return cohorts.visitor_summary(cohort, visits, F.lit(last).cast("date"), months, own, self.cuts, self.last_quarter)

    def visitor_summary(self, list_name: str | None = None, with_personas: bool = True) -> DataFrame:
        cohort = self.cohort(list_name)
        return self._summary(cohort, cohort.select("dg_id"), with_personas)

    def visitor_summary_by_list(self) -> DataFrame:
        """The summary of every target list's visitors, in one pass."""
        cohort = cohorts.listed_visitors(self.visitors, self.tables.target_npis)
        return self._summary(cohort, cohort.select("list_name", "dg_id"), True)
