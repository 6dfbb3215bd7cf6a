"""Finds secrets in texts, and links the parts of credentials that come in several.

Some strings give themselves away: an assignment to a name like ``password``, an access key id,
a long hexadecimal string.  Others -- a user name, a random-looking string, a server's
address -- are weak candidates that mean little alone.  These are reported only if the parts
that complete them stand nearby in the same scope: an identifier with a secret, a secret with
an identifier, an endpoint with both.

Nearness is an interval join.  Positions are put into cells as wide as the reach, and each cell
keeps only the first and last position of every role, which is all that a candidate in it
or next to it has to know; so a text full of parts doesn't multiply rows.  Everything is done
with DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbler.llm.common import packed, saved, table, unpacked


class Kind(NamedTuple):
    """A sort of span.  ``pattern``: its matches, leftmost first and not overlapping; ``checks``:
    what a match must also contain; ``role``: the part of a credential that it can be."""
    name: str
    pattern: str
    checks: Sequence[str]
    role: str
    weak: bool


#: Strong kinds first; spans that begin at the same place are listed in this order.
KINDS = (
    Kind("assign",
         r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         (r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",), "secret", False),
    Kind("access", r"AKIA[A-Z0-9]+", (r"^.{20}",), "identifier", False),
    Kind("hex", r"[0-9a-f]{24,}", (), "secret", False),
    Kind("identifier",
         r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
         (), "identifier", True),
    Kind("secret", r"[A-Za-z0-9+/_-]{20,}={0,2}", ("[A-Z]", "[a-z]", "[0-9]"), "secret", True),
    Kind("endpoint",
         r"""(?i)\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{3,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.:-]{3,})""",
         (), "endpoint", True),
)
#: The roles that must be near a weak candidate of each role.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier",),
               "endpoint": ("identifier", "secret")}


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """Matches as (kind's order, number, code points before it since the last match, text)."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.transform(F.split(text, kind.pattern, -1), lambda x: F.length(x))
    return F.when(text.rlike(kind.pattern), F.transform(found, lambda hit, i: F.struct(
        F.lit(order).alias("kind"), i.alias("number"), between[i].alias("gap"), hit.alias("hit"))))


def _spans(matches: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """(scope, kind, start, end, weak) of every span, the weak ones inside strong ones left out."""
    upto = Window.partitionBy("scope", "kind").orderBy("number")
    ends = F.sum(F.col("gap") + F.length("hit")).over(
        upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    valid = F.lit(True)
    for i, kind in enumerate(kinds):
        for check in kind.checks:
            valid = valid & ((F.col("kind") != i) | F.col("hit").rlike(check))
    spans = (matches.select("scope", F.inline("matches"))
             .withColumn("end", ends).withColumn("start", F.col("end") - F.length("hit"))
             .where(valid).select("scope", "kind", "start", "end"))
    is_weak = F.col("kind").isin([i for i, k in enumerate(kinds) if k.weak])
    before = Window.partitionBy("scope").orderBy("start", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    strong_end = F.max(F.when(~is_weak, F.col("end"))).over(before)
    return (spans.withColumn("covered", F.coalesce(strong_end > F.col("start"), F.lit(False)))
            .where(~(is_weak & F.col("covered"))).drop("covered").withColumn("weak", is_weak))


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak rows of ``parts`` (scope, role, weak, start and more) whose complementary roles
    both begin within ``reach`` of them in the same scope."""
    cell = F.floor(F.col("start") / reach)
    ends = parts.groupBy(F.col("scope").alias("in_scope"), cell.alias("cell"), "role").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    seen = ends.select("in_scope", "cell", F.col("role").alias("near_role"), "first", "last")
    weak = parts.where("weak").withColumn("own", cell).withColumn(
        "next_to", F.explode(F.array(cell - 1, cell, cell + 1)))
    near = ((F.col("next_to") == F.col("own"))
            | ((F.col("next_to") < F.col("own")) & (F.col("last") >= F.col("start") - reach))
            | ((F.col("next_to") > F.col("own")) & (F.col("first") <= F.col("start") + reach)))
    found = (weak.join(seen, (F.col("scope") == F.col("in_scope")) & (F.col("next_to") == F.col("cell")))
             .where(near).groupBy(*parts.columns).agg(F.collect_set("near_role").alias("roles")))
    complete = F.lit(False)
    for role, needed in COMPLEMENTS.items():
        complete = complete | ((F.col("role") == role) & (
            F.size(F.array_intersect("roles", F.array(*map(F.lit, needed)))) == len(needed)))
    return found.where(complete).drop("roles")


def find_secrets(documents: DataFrame, text: str = "text", reach: int = 200,
                 kinds: Sequence[Kind] = KINDS, keep: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``documents`` with ``secrets``: an array of (start, order, kind, end, weak).

    Positions are code points, ``end`` exclusive; spans are sorted by start, then by the order of
    ``kinds``.  Each row is a scope of its own, also if ids or whole rows repeat.  Null and empty
    texts have no spans.  An input column named ``secrets`` is replaced.  The rows, or only
    their columns to ``keep``, are written once to the shared folder with their matches.
    """
    found = F.array(*[_matches(F.coalesce(F.col(text), F.lit("")), i, k) for i, k in enumerate(kinds)])
    rows = saved(packed(documents, keep, scope=F.monotonically_increasing_id(),
                        matches=F.flatten(F.filter(found, lambda x: x.isNotNull()))), "matches")
    spans = saved(_spans(rows, kinds), "spans")
    roles = F.element_at(F.array(*[F.lit(k.role) for k in kinds]), F.col("kind") + 1)
    linked = link_parts(spans.withColumn("role", roles), reach)
    names = F.element_at(F.array(*[F.lit(k.name) for k in kinds]), F.col("kind") + 1)
    secrets = (spans.where(~F.col("weak")).union(linked.select(spans.columns))
               .groupBy(F.col("scope").alias("of")).agg(F.sort_array(F.collect_list(F.struct(
                   "start", F.col("kind").alias("order"), names.alias("kind"), "end", "weak")))
                   .alias("secrets")))
    joined = rows.join(secrets, rows.scope == secrets.of, "left")
    return unpacked(joined, secrets=F.coalesce("secrets", F.array().cast(
        secrets.schema["secrets"].dataType)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts per strong kind, and where all spans lie."""
    found = find_secrets(table(spark, folder, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    strong = F.filter("secrets", lambda s: ~s["weak"])
    return found.select(
        "doc_id", *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
                    .alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
