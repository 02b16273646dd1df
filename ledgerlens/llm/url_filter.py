"""URL filter: explicit rules first, then a tree of path templates learned per host.

Every URL becomes a path in its host's tree. Variable segments (numbers, identifiers) turn into
wildcards, and sibling branches whose labels do not differ beyond chance are merged, so that each
remaining template gathers enough labelled pages to be judged. A template is rejected when its
smoothed share of blocked pages is high. Pages that a rule decides are the labels; a template
without any takes the share of its host, then of the corpus.

The tree is built level by level from one row per distinct (host, template, next segment), which
each task combines before rows move; no host's pages ever meet in one task.

Defined cases: a NULL URL or one without ``://`` has an empty host and path and is judged by the
empty host's template; repeated rows count as often as they occur; an empty table gives an empty
result; other columns play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.words import full_text, lower_ascii
from ledgerlens.operators.lookups import checked_broadcast


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Tree:
    """``z``: how many standard errors two branches must differ by to stay apart.
    ``strength``: labelled pages that the wider share counts as when smoothing."""

    z: float = 2.0
    strength: float = 10.0
    reject_from: float = 0.8


WILDCARD = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def deciding_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """name and verdict of the longest rule that fits; NULL when none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The path's segments; those with a digit are variable in every tree."""
    return F.transform(F.array_remove(F.split(path, "/"), ""),
                       lambda s: F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s))


def _totals() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]


def learn_templates(branches: DataFrame, tree: Tree = Tree()) -> DataFrame:
    """host, segments, template and rejected of every row of ``branches``: one per distinct host
    and segments, with its numbers of pages, labelled pages and blocked pages."""
    state, level = branches.withColumn("template", F.lit("")), 0
    while _can_split(state.where(F.size("segments") > level)):
        state = stored(_generalise(state.withColumn("segment", F.get("segments", F.lit(level))), tree)
                       .drop("segment"), "url-tree")
        level += 1
    # No branch can differ from its siblings any more, so all further segments are wildcards.
    rest = F.transform(F.slice("segments", F.lit(level + 1), F.size("segments")), lambda _: F.lit(WILDCARD))
    state = stored(state.withColumn("template", F.concat_ws("/", "template", rest)), "url-tree")
    overall = state.agg(F.sum("blocked"), F.sum("labelled")).first()
    share = (overall[0] or 0) / max(1, overall[1] or 0)

    def smoothed(wider: Column) -> Column:
        return (F.col("blocked") + wider * tree.strength) / (F.col("labelled") + tree.strength)

    hosts = state.groupBy("host").agg(*_totals()).select("host", smoothed(F.lit(share)).alias("host_share"))
    templates = state.groupBy("host", "template").agg(*_totals()).join(hosts, "host")
    judged = templates.select("host", "template",
                              (smoothed(F.col("host_share")) >= tree.reject_from).alias("rejected"))
    return state.join(judged, ["host", "template"]).select("host", "segments", "template", "rejected")


def _can_split(deeper: DataFrame) -> bool:
    """Whether a template has both blocked and allowed pages among those with a further segment."""
    mixed = deeper.groupBy("host", "template").agg(*_totals()).where("blocked > 0 and blocked < labelled")
    return not mixed.isEmpty()


def _generalise(state: DataFrame, tree: Tree) -> DataFrame:
    """``state`` with every template longer by its row's next segment or a wildcard."""
    deeper = state.where("segment is not null")
    children = deeper.groupBy("host", "template", "segment").agg(*_totals())
    parents = children.groupBy("host", "template").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("labelled", "blocked")])
    others = F.col("all_labelled") - F.col("labelled")
    mean = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    own = F.col("blocked") / F.greatest("labelled", F.lit(1))
    rest = (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1))
    # Two shares differ when they are z standard errors apart; without labels they never do.
    error = F.sqrt(mean * (1 - mean) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    differs = (F.col("labelled") > 0) & (others > 0) & (F.abs(own - rest) > error * tree.z)
    named = children.join(parents, ["host", "template"]).select(
        "host", "template", "segment",
        F.when(differs, F.col("segment")).otherwise(WILDCARD).alias("as"))
    longer = deeper.join(named, ["host", "template", "segment"]).withColumn(
        "template", F.concat_ws("/", "template", "as")).drop("as")
    return state.where("segment is null").unionByName(longer)


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...], tree: Tree = Tree(),
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, template and verdict (allow or block)."""
    host, path = host_and_path(full_text(pages[url_col]))
    split = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    judged = split.select("id", "host", "path", _segments(F.col("path")).alias("segments"),
                          deciding_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    branches = judged.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("pages"), F.count("rule").alias("labelled"),
        F.count(F.when(F.col("rule.verdict") == "block", 1)).alias("blocked"))
    templates = checked_broadcast(stored(learn_templates(stored(branches, "url-branches"), tree), "url-templates"))
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.join(templates, ["host", "segments"]).select(
        "id", "host", "path", F.col("rule.name").alias("rule"), "template",
        F.coalesce("rule.verdict", learned).alias("verdict"))
