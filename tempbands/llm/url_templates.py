"""URL filter: host rules first, then a tree of path templates per host.

Pages that no rule covers are judged by what the rules say about pages of the
same kind.  Per host, paths are folded into templates level by level: a segment
that holds a good share of its branch stays as it is, all others become ``*``.
Templates that differ in one segment only, and whose blocked shares do not
differ beyond chance, pool their evidence.  Templates without any ruled page are
judged by the other templates of their family and host, each of which counts once,
however many pages it has: one blocked folder says little about its neighbours.  A
template is rejected when its smoothed share of blocked pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempbands.session import durable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateOptions:
    """When a segment stays literal, and when a template is rejected."""

    max_depth: int = 6  # deeper segments count as one
    literal_share: float = 0.05  # of the branch's pages
    literal_rows: int = 3
    prior_weight: float = 5.0  # pages that the host's blocked share stands for
    similar_z: float = 2.0  # standard errors within which branches are alike
    least_labelled: int = 5  # pages of the template, or else other templates of the host
    reject_at: float = 0.8


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and ``/``, ``?``, ``#`` or the end, ASCII lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _with_templates(pages: DataFrame, options: TemplateOptions) -> DataFrame:
    """Add ``template``: the page's path with variable segments as ``*``."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", options.max_depth)
    pages = durable(pages.withColumn("segments", segments).withColumn("template", F.lit("")))
    depth = pages.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        branches = (
            pages.where(segment.isNotNull())
            .groupBy("host", "template", segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        totals = branches.groupBy("host", "template").agg(F.sum("rows").alias("all_rows"))
        literal = (
            branches.join(totals, ["host", "template"])
            .where((F.col("rows") >= options.literal_rows) & (F.col("rows") >= options.literal_share * F.col("all_rows")))
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        name = F.when(F.col("literal"), F.col("segment")).otherwise("*")
        pages = durable(
            pages.withColumn("segment", segment)
            .join(literal, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name)))
            .drop("segment", "literal")
        )
    return pages.drop("segments")


def _judged_templates(pages: DataFrame, options: TemplateOptions) -> DataFrame:
    """Per host and template: its evidence, pooled with like branches, and whether it is rejected."""
    labelled = F.count("verdict").alias("labelled")
    blocked = F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")
    own = pages.groupBy("host", "template").agg(labelled, blocked)
    # Branches that differ in their first segment only share a family.
    own = own.withColumn("family", F.regexp_replace("template", "^/[^/]*", "/*"))
    own = own.withColumn("share", F.try_divide("blocked", "labelled"))  # null without ruled pages
    hosts = own.groupBy("host").agg(
        F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"),
        F.count("share").alias("host_templates"), F.avg("share").alias("host_share"),
    )
    families = own.groupBy("host", "family").agg(
        F.sum("labelled").alias("fam_labelled"), F.sum("blocked").alias("fam_blocked"),
        F.count("share").alias("fam_templates"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("fam_shares"),
    )
    rate = F.try_divide("fam_blocked", "fam_labelled")
    error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("labelled")))
    alike = F.coalesce(F.abs(F.col("share") - rate) <= options.similar_z * error, F.lit(False))
    host_rate = F.coalesce(F.try_divide("host_blocked", "host_labelled"), F.lit(0.0))
    prior = F.lit(options.prior_weight)
    by_pages = (F.col("blocked") + prior * host_rate) / (F.col("labelled") + prior)
    by_others = (F.col("fam_shares") + prior * F.coalesce("host_share", F.lit(0.0))) / (F.col("fam_templates") + prior)
    evidence = F.when(F.col("share").isNull(), F.col("host_templates")).otherwise(F.col("labelled"))
    return (
        own.join(families, ["host", "family"])
        .join(hosts, "host")
        .withColumn("labelled", F.when(alike, F.col("fam_labelled")).otherwise(F.col("labelled")))
        .withColumn("blocked", F.when(alike, F.col("fam_blocked")).otherwise(F.col("blocked")))
        .withColumn("blocked_share", F.when(F.col("share").isNull(), by_others).otherwise(by_pages))
        .withColumn("rejected", (evidence >= options.least_labelled) & (F.col("blocked_share") >= options.reject_at))
        .select("host", "template", "blocked_share", "rejected")
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule], options: TemplateOptions = TemplateOptions()) -> DataFrame:
    """Judge every page by its URL; ``pages`` needs ``page_id`` and ``url``.

    Returns ``page_id, host, path, rule, verdict, template, blocked_share``.
    ``rule`` is null where no rule fits; the verdict then comes from the page's
    template.  A null URL or one without ``://`` has an empty host and path and
    is judged like any other.  Repeated rows and ids are each judged; other
    columns are ignored; an empty table gives an empty result.
    """
    named = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    ruled = named.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", "found.verdict"
    )
    placed = _with_templates(ruled, options)
    judged = _judged_templates(placed, options)
    by_template = F.when(F.col("rejected"), "block").otherwise("allow")
    return placed.join(judged, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_template).alias("verdict"), "template", "blocked_share"
    )
