"""Credentials in texts, alone or in parts.

Strong finds stand alone: assignments of long values to names such as
``password``, cloud access identifiers, and long hexadecimal keys.

Weak candidates (a short value after such a name) are mostly harmless, yet with
the other parts of a credential beside them they open something.  An account or
access identifier, a secret and an endpoint belong together if they lie within
one scope, a stretch of a given length.  An interval join finds them: positions
fall into cells as long as the scope, and a candidate meets one summary row of
its own cell and of the two beside it, however many parts those hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
ASSIGN = _NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
# Complementary parts of a credential whose secret is weak.
IDENTIFIER = (r"""(?i:\b(?:user(?:name|_?id)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[a-z0-9@._+-]{3,})"""
              r"|\bA[KS]IA[A-Z0-9]{12,}")
ENDPOINT = r"""(?i:\b[a-z][a-z0-9+.-]{1,20}://[a-z0-9._-]+|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9._-]{3,})"""
LONG_VALUE, WEAK_VALUE, LONG_ACCESS = 12, 6, 18
SCOPE = 300  # characters
BLOCK_MATCHES = 64
KINDS = ("assign", "access", "hex", "linked")


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap: an array of
    (from, to, length of ``group``), in code points, the end exclusive.  Text between the matches and
    the matches themselves alternate, so running sums of their lengths give positions."""
    both = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("part"))
    span = "struct<from:int,to:int,part:int>"
    moved = lambda s, by: F.struct((s["from"] + by).alias("from"), (s["to"] + by).alias("to"), s["part"].alias("part"))

    def walk(block: Column) -> Column:
        return F.aggregate(
            block, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found")),
            lambda s, x: F.struct(
                (s["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
                F.when(x["size"].isNull(), s["found"]).otherwise(F.concat(s["found"], F.array(F.struct(
                    (s["at"] + x["gap"]).alias("from"), (s["at"] + x["gap"] + x["size"]).alias("to"),
                    x["part"].alias("part"))))).alias("found")))

    # Adding to an array copies it, so positions are summed within short blocks first.
    once = lambda value, then: F.transform(F.array(value), then)[0]
    blocks = once(both, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK_MATCHES).cast("int")),
        lambda b: walk(F.slice(all_, b * BLOCK_MATCHES + 1, BLOCK_MATCHES))))
    starts = lambda walked: F.aggregate(walked, F.array(F.lit(0)), lambda s, w: F.concat(s, F.array(F.element_at(s, -1) + w["at"])))
    found = once(blocks, lambda walked: F.flatten(F.zip_with(
        walked, F.slice(starts(walked), 1, F.size(walked)), lambda w, by: F.transform(w["found"], lambda s: moved(s, by)))))
    none = F.lit(None).cast(f"array<{span}>")
    return F.coalesce(F.when(text.rlike(pattern), found).otherwise(none), F.array().cast(f"array<{span}>"))


def _parts(docs: DataFrame) -> DataFrame:
    """Weak secrets, identifiers and endpoints of the texts that have a weak secret."""
    weak = lambda s: s["part"].between(WEAK_VALUE, LONG_VALUE - 1)
    some = docs.withColumn("secret", F.filter(match_spans(F.col("text"), ASSIGN, 1), weak)).where(F.size("secret") > 0)
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), spans.alias("spans")) for kind, spans in (
        ("secret", F.col("secret")), ("identifier", match_spans(F.col("text"), IDENTIFIER)),
        ("endpoint", match_spans(F.col("text"), ENDPOINT)))])
    return (some.select("doc_id", "text_key", F.explode(kinds).alias("x"))
            .select("doc_id", "text_key", "x.kind", F.explode("x.spans").alias("span"))
            .select("doc_id", "text_key", "kind", "span.from", "span.to"))


def linked_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak secrets with an identifier or endpoint within ``scope`` characters
    between them: ``doc_id``, ``text_key`` and the spans in ``linked``."""
    parts = _parts(docs)
    # A part counts in each cell that it touches.
    cells = (parts.where("kind <> 'secret'")
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / scope), F.floor((F.col("to") - 1) / scope))))
             .groupBy("doc_id", "text_key", "cell")
             .agg(F.min("from").alias("first_from"), F.max("to").alias("last_to"),
                  F.min("to").alias("first_to"), F.max("from").alias("last_from")))
    secrets = parts.where("kind = 'secret'").select(
        "doc_id", "text_key", "from", "to",
        F.explode(F.sequence(F.floor(F.col("from") / scope) - 1, F.floor((F.col("to") - 1) / scope) + 1)).alias("cell"))
    # In cells before the secret the last part is nearest, in those after it the first.
    own = (F.floor(F.col("from") / scope) <= F.col("cell")) & (F.col("cell") <= F.floor((F.col("to") - 1) / scope))
    near = own | ((F.col("last_to") <= F.col("from")) & (F.col("from") - F.col("last_to") <= scope)) \
        | ((F.col("first_from") >= F.col("to")) & (F.col("first_from") - F.col("to") <= scope))
    return (secrets.join(cells, ["doc_id", "text_key", "cell"]).where(near)
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("from", "to")).alias("linked")))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Credential spans of each row's whole ``text``: ``doc_id`` and the arrays ``assign``,
    ``access``, ``hex`` and ``linked`` of (from, to), in code points, the end exclusive.

    A null or empty text has none.  Rows are told apart by id and text, so rows
    that repeat an id keep their own finds; a null id is an id of its own.
    """
    text = F.coalesce("text", F.lit(""))
    # A struct with a null id equals another one, a null id equals none.
    docs = docs.select(F.struct("doc_id").alias("doc_id"), text.alias("text"), F.xxhash64(text, F.length(text)).alias("text_key"))
    span = "array<struct<from:int,to:int>>"
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to"))).cast(span)
    strong = docs.select(
        "doc_id", "text_key",
        plain(F.filter(match_spans(F.col("text"), ASSIGN, 1), lambda s: s["part"] >= LONG_VALUE)).alias("assign"),
        plain(F.filter(match_spans(F.col("text"), ACCESS), lambda s: s["part"] >= LONG_ACCESS)).alias("access"),
        plain(match_spans(F.col("text"), HEX)).alias("hex"))
    linked = linked_secrets(docs, scope).select(F.col("doc_id").alias("linked_id"), F.col("text_key").alias("linked_key"), "linked")
    return (strong.join(linked, (F.col("text_key") == F.col("linked_key")) & (F.col("doc_id") == F.col("linked_id")), "left")
            .select("doc_id.doc_id", "assign", "access", "hex", F.coalesce("linked", F.array().cast(span)).alias("linked")))


def span_list(*kinds: str) -> Column:
    """The spans of these kinds as ``kind:start:end``, by start, then in order of ``KINDS``."""
    tag = lambda kind: lambda s: F.struct(s["from"].alias("from"), F.lit(KINDS.index(kind)).alias("n"), s["to"].alias("to"))
    tagged = [F.transform(kind, tag(kind)) for kind in kinds]
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(F.concat(*tagged)), lambda s: F.concat_ws(
        ":", F.get(names, s["n"]), s["from"].cast("string"), s["to"].cast("string"))), ",")
