"""Secret scan: credentials in texts, judged by who else owns the same string.

Fixed patterns find credentials that name themselves (an assignment to a password-like name, an
access key prefix, a long hexadecimal run). Long mixed strings without such a mark are only
candidates: their hashes are counted over the whole corpus by distinct repositories and owners.
A string found with many owners, or in many repositories of one, is a copied example; one that
stays in its place looks live and is reported too. All of it is built-in expressions and aggregates.

Defined cases: NULL text counts as empty; repeated rows each report the same spans, and count
once towards ownership; a NULL owner is an owner of its own; an empty table gives an empty
result; other columns play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.words import bind, full_text


@dataclass(frozen=True)
class Pattern:
    """Matches are taken from left to right without overlap; those whose ``group`` is shorter
    than ``min_length`` are dropped afterwards."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
PATTERNS = (
    Pattern("assign", ASSIGNMENT, group=2, min_length=8),
    Pattern("access", r"AKIA[A-Z0-9]+", min_length=16),
    # Greedy runs start where the run starts, so the length can stand in the pattern.
    Pattern("hex", r"[0-9a-f]{32,}"),
)
# Long strings that carry no mark of being a credential: whole base64 runs with +, / or = that mix
# upper case, lower case and digits, and otherwise runs that mix letters and digits. A base64 run
# does not start after a dot or within a longer run, as the path of a URL does.
BASE64 = (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9]*[+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
          r"(?=[A-Za-z0-9+/=]{20})[A-Za-z0-9+/]++={0,2}+(?![A-Za-z0-9_=-])")
CANDIDATE = Pattern(
    "owned", BASE64 + r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}")
# A live-looking string has at least this many different characters.
MIN_DISTINCT_CHARACTERS = 8
# A string that more owners or more repositories than this have is a widely copied example.
MAX_OWNERS = 3
MAX_REPOSITORIES = 20

_SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def spans(text: Column, pattern: Pattern) -> Column:
    """The pattern's matches as (start, end, kind, value): code points, end exclusive; the value
    is the SHA-256 of the secret, which itself is never stored."""

    def located(found: Column) -> Column:
        # Splitting by the pattern gives the texts between the matches, hence the positions.
        gaps = F.transform(F.split(text, pattern.regex, -1), lambda gap: F.char_length(gap))
        pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                           lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("done"))

        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + pair["gap"]
            end = start + F.char_length(pair["match"])
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(pattern.kind).alias("kind"),
                            F.regexp_extract(pair["match"], pattern.regex, pattern.group).alias("value"))
            return F.struct(end.alias("at"), F.concat(state["done"], F.array(span)).alias("done"))

        return F.aggregate(pairs, none, step, lambda state: state["done"])

    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    every = F.when(text.rlike(pattern.regex), bind(found, located)).otherwise(F.array().cast(_SPANS))
    return F.filter(every, lambda s: F.char_length(s["value"]) >= pattern.min_length)


def _hashed(found: Column) -> Column:
    return F.transform(found, lambda s: s.withField("value", F.sha2(s["value"], 256)))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               owner_col: str = "source", repository_col: str | None = None) -> DataFrame:
    """One row per document: id, text_key, owner, repository, marked and candidate spans; stored.

    Without a repository column every document counts as a repository of its own.
    """
    text = full_text(docs[text_col])
    marked = F.concat(*[spans(text, p) for p in PATTERNS])
    looks_live = F.filter(spans(text, CANDIDATE), lambda s: (
        F.size(F.array_distinct(F.split(s["value"], ""))) >= MIN_DISTINCT_CHARACTERS))

    def apart(known: Column) -> Column:
        free = F.filter(looks_live, lambda s: ~F.exists(
            known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return F.struct(_hashed(known).alias("marked"), _hashed(free).alias("candidates"))

    repository = docs[repository_col] if repository_col else docs[id_col]
    found = docs.select(
        docs[id_col].alias("id"), F.xxhash64(text).alias("text_key"),
        docs[owner_col].alias("owner"), repository.alias("repository"),
        bind(marked, apart).alias("found"))
    return stored(found.select("id", "text_key", "owner", "repository", "found.*"), "secret-spans")


def ownership(found: DataFrame) -> DataFrame:
    """value, n_repositories and n_owners of every secret or candidate of the corpus.

    Rows are made distinct and counted in steps that combine inside each task first, so a string
    that a third of all documents share stays a handful of rows per task.
    """
    held = found.select("owner", "repository", F.explode(F.concat("marked", "candidates")).alias("s"))
    places = held.groupBy(F.col("s.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("value").agg(
        F.sum("repositories").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))


def scan_secrets(found: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per finding: id, text_key, start, end, kind, value (hash), n_repositories, n_owners
    and live, which is false for widely copied examples."""
    each = found.select("id", "text_key", F.explode(F.concat("marked", "candidates")).alias("s"))
    return each.select("id", "text_key", "s.*").join(ownership(found), "value").select(
        "id", "text_key", "start", "end", "kind", "value", "n_repositories", "n_owners",
        ((F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)).alias("live"))


def document_findings(found: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per row of ``found``: id, the marked spans, and all reported spans: the marked
    ones and the candidates that stay with their owners. Both are in text order."""
    live = scan_secrets(found, max_owners, max_repositories).where((F.col("kind") == CANDIDATE.kind) & F.col("live"))
    added = live.groupBy(F.col("id").alias("of_id"), F.col("text_key").alias("of_key")).agg(
        F.collect_set(F.struct("start", "end", "kind")).alias("added"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    plain = F.transform("marked", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     s["kind"].alias("kind")))
    both = found.join(added, same, "left").select("id", plain.alias("marked"), "added")
    everything = F.concat("marked", F.coalesce("added", F.array().cast(
        "array<struct<start:int,end:int,kind:string>>")))
    return both.select("id", _ordered(F.col("marked")).alias("marked"), _ordered(everything).alias("spans"))


def _ordered(found: Column) -> Column:
    """Spans by start, then in the order in which the patterns are listed."""
    kinds = F.array(*[F.lit(p.kind) for p in (*PATTERNS, CANDIDATE)])
    ranked = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.sort_array(ranked)


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
