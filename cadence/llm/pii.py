"""Finding and redacting personal data.

Strict rules find e-mail addresses, IP addresses, card and phone numbers that
are well formed. Broad generators then propose everything that looks like
personal data or a secret, and boosted trees judge each proposal by its format
and the words before it. The trees are fitted with Spark ML on generated
examples and applied as plain column expressions: each document is handled on
its own row, without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import let, whole_row
from cadence.sources.tables import read_table

# Possessive repeats and look-behinds only save steps: they find the same
# matches as the plain patterns, in time proportional to the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "secret")
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Broad patterns: long codes, address-like text, and runs of digits.
CODE = r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+"
_IN_ADDRESS = r"[^\s<>()\[\]\"',;:/=?&@]"
ADDRESS = rf"(?<![^\s<>()\[\]\"',;:/=?&@]){_IN_ADDRESS}++(?:@|\x20?[(\[]at[)\]]\x20?){_IN_ADDRESS}*[\p{{L}}\p{{M}}\p{{N}}]"
NUMBER = r"(?<![0-9A-Za-z.])[0-9(](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
PROPOSERS = (CODE, ADDRESS, NUMBER)

#: Words before a proposal that speak for and against personal data.
FOR = r"(?i)(token|secret|key|passw|card|visa|phone|tel|call|mobile|fax|mail|contact)\W{0,8}\w{0,4}\W{0,6}$"
AGAINST = r"(?i)(order|invoice|page|isbn|version|ref|total|year|item|serial|part|file|path|build)\W{0,8}\w{0,4}\W{0,6}$"
FEATURES = ("proposer", "n_chars", "n_digits", "n_letters", "n_upper", "n_marks", "luhn", "n_distinct", "word_for", "word_against")

#: Generated examples to fit and to calibrate on, and the precision that calibration asks for.
EXAMPLES = 4000
PRECISION = 0.98

_SPAN = "array<struct<start:int,end:int,kind:int,match:string>>"


#: Matches that are placed together. Adding to an array copies it, so long lists grow by whole parts.
PART = 256


def _found(text: Column, pattern: str, possible: Column, kind: int = 0) -> Column:
    """Matches of ``pattern`` with their places in code points; none is looked for unless ``possible``."""
    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def place_part(acc: Column, part: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return let(F.aggregate(part, start, place), lambda done: F.struct(done["at"].alias("at"), F.concat(acc["parts"], F.array(done["spans"])).alias("parts")))

    def placed(pairs: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(PART)), lambda i: F.slice(pairs, i, F.lit(PART)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("parts"))
        return F.flatten(F.aggregate(parts, start, place_part, lambda acc: acc["parts"]))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = let(F.filter(pairs, lambda x: x["match"].isNotNull()), placed)
    return F.when(possible, found).otherwise(F.array().cast(_SPAN))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def strict_spans(text: Column) -> dict[str, Column]:
    """Well-formed spans of ``text`` by kind."""
    size = lambda x: F.length(_digits(x["match"]))
    return {
        "email": _found(text, EMAIL, F.contains(text, F.lit("@")), 0),
        "ip": F.filter(_found(text, IP, text.rlike(r"[0-9]\.[0-9]"), 1), lambda x: x["match"].rlike(rf"^{_PART}(\.{_PART}){{3}}$")),
        "card": F.filter(_found(text, CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), 2),
                         lambda x: size(x).between(12, 19) & F.call_function("luhn_check", _digits(x["match"]))),
        "phone": F.filter(_found(text, PHONE, F.contains(text, F.lit("+")), 3), lambda x: size(x).between(9, 15)),
    }


def features(proposer: Column, match: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a proposal: its format and the text before it."""
    count = lambda pattern: F.length(F.regexp_replace(match, pattern, ""))
    digits = _digits(match)
    flags = {"luhn": F.length(digits).between(12, 19) & F.call_function("luhn_check", F.substring(digits, 1, 19)),
             "word_for": before.rlike(FOR), "word_against": before.rlike(AGAINST)}
    out = {"proposer": proposer, "n_chars": F.length(match), "n_digits": F.length(digits), "n_letters": count("[^A-Za-z]"),
           "n_upper": count("[^A-Z]"), "n_marks": count(r"[A-Za-z0-9]"), **flags,
           "n_distinct": F.size(F.array_distinct(F.split(match, "")))}
    return {name: out[name].cast("double") for name in FEATURES}


@dataclass(frozen=True)
class Detector:
    """Fitted trees, one text each as Spark prints it, with their weights and the score to reach."""

    trees: tuple[tuple[float, str], ...]
    threshold: float

    def score(self, seen: Column) -> Column:
        """Sum of the trees' votes for a struct of :data:`FEATURES`."""
        return sum((F.lit(w) * _tree(text, seen) for w, text in self.trees), F.lit(0.0))


def _tree(text: str, seen: Column) -> Column:
    """A printed regression tree as nested conditions."""
    lines = iter([x.strip() for x in text.splitlines() if re.match(r"\s*(If|Else|Predict)", x)])

    def node() -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        index, most = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
        low = node()
        next(lines)  # the matching "Else"
        return F.when(seen[FEATURES[int(index)]] <= float(most), low).otherwise(node())

    return node()


def examples(spark: SparkSession, rows: int, seed: int = 1) -> DataFrame:
    """Generated proposals: ``before``, ``match``, ``proposer`` and ``label``.

    Half are phone and card numbers, disguised addresses and secrets, some with
    a typing error; half are order numbers, book numbers, dates, long compound
    words, paths and the like. Words before them often point the right way.
    """
    key = lambda i: F.sha2(F.concat_ws("-", F.lit(seed), "id", F.lit(i)), 256)
    digits = F.concat(*[F.conv(F.substring(key(1), 13 * i + 1, 13), 16, 10) for i in range(4)])
    d = lambda start, n: F.substring(digits, start, n)
    word = lambda i, n: F.translate(F.substring(key(i), 1, n), "0123456789", "ghijklmnop")
    positive = [
        (0, key(2)), (0, F.substring(key(2), 1, 40)), (0, F.concat(F.upper(word(3, 4)), F.substring(key(2), 1, 20), F.upper(word(4, 6)))),
        (2, F.concat(F.lit("4"), d(3, 15))), (2, F.concat(F.lit("5"), d(3, 15))), (2, F.concat_ws(" ", *[F.concat(F.lit("4"), d(4 * i + 2, 3)) for i in range(4)])),
        (2, F.concat(F.lit("("), d(2, 3), F.lit(") 555-"), d(7, 4))), (2, F.concat_ws("-", d(2, 3), d(6, 3), d(11, 4))),
        (1, F.concat(word(3, 6), F.lit(" (at) "), word(4, 7), F.lit(".com"))), (1, F.concat(word(3, 5), F.lit("[at]"), word(4, 7), F.lit(".org")))]
    negative = [
        (0, F.concat_ws("-", word(3, 6), word(4, 5), word(5, 8))), (0, F.concat_ws("/", word(3, 4), word(4, 7), word(5, 6), word(6, 5))), (0, F.concat(word(3, 9), word(4, 12))),
        (0, F.concat(F.lit("=" * 24))), (2, d(2, 8)), (2, F.concat(F.lit("978-"), d(2, 1), F.lit("-"), d(4, 4), F.lit("-"), d(9, 4), F.lit("-"), d(14, 1))),
        (2, F.concat(F.lit("2024-0"), d(2, 1), F.lit("-1"), d(3, 1))), (2, d(2, 10)), (1, F.concat(F.lit("@"), word(3, 8))), (1, F.concat(word(3, 4), F.lit("@"), word(4, 3)))]
    pick = lambda kinds: F.array(*[F.struct(F.lit(p).alias("proposer"), m.alias("match")) for p, m in kinds])
    hint = lambda words: F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(words))).cast("int"))
    label, nth = F.col("id") % 2, F.pmod(F.xxhash64("id", F.lit(seed), F.lit("kind")), F.lit(10)).cast("int")
    plain = ["and then ", "in the end ", "of it. ", "", "with "]
    return spark.range(rows).select(
        label.cast("double").alias("label"),
        F.when(label == 1, hint(['token = "', "phone: ", "card ", "mail ", *plain])).otherwise(hint(["order ", "invoice no. ", "ISBN ", "file ", *plain])).alias("before"),
        F.when(label == 1, F.get(pick(positive), nth)).otherwise(F.get(pick(negative), nth)).alias("x")).select("label", "before", "x.*")


def fit_detector(spark: SparkSession, rows: int = EXAMPLES, precision: float = PRECISION) -> Detector:
    """Fit the trees on ``rows`` examples and set the threshold on as many others:
    the lowest score from which on the share of true cases is ``precision``."""
    def seen(seed: int) -> DataFrame:
        x = examples(spark, rows, seed)
        return x.select("label", *[c.alias(n) for n, c in features(F.col("proposer"), F.col("match"), F.col("before")).items()])

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(vectors.transform(seen(1)).select("label", "features").coalesce(2))
    trees = tuple((w, t.toDebugString) for w, t in zip(model.treeWeights, model.trees))
    score = Detector(trees, 0.0).score(F.struct(*FEATURES))
    # A few distinct scores: one for each combination of leaves that occurs.
    steps = seen(2).groupBy(F.round(score, 3).alias("score")).agg(F.sum("label").alias("true"), F.count("label").alias("n")).orderBy(F.desc("score")).collect()
    true = n = 0
    threshold = 0.0
    for s in steps:
        true, n = true + s["true"], n + s["n"]
        if true >= precision * n:
            threshold = s["score"] - 0.001
    return Detector(trees, threshold)


def added_spans(text: Column, strict: Column, detector: Detector) -> Column:
    """Proposals that the trees accept, but for those that add nothing to the strict spans or to an earlier accepted one.

    A proposal adds something if a letter or digit of it lies outside; a name
    with an equals sign before it does not count. What a well-formed e-mail
    address is only a part of is an address, whatever the trees say.
    """
    possible = text.rlike(r"[0-9@]") | text.rlike(r"[(\[]at[)\]]")
    proposed = F.concat(*[_found(text, p, possible, k) for k, p in enumerate(PROPOSERS)])

    def accepted(x: Column) -> Column:
        before = F.substring(text, F.greatest(x["start"] - 23, F.lit(1)), F.least(x["start"], F.lit(24)))
        seen = F.struct(*[c.alias(n) for n, c in features(x["kind"], x["match"], before).items()])
        rest = lambda acc, n: F.substring(x["match"], acc["at"] - x["start"] + 1, n)

        def beside(acc: Column, s: Column) -> Column:
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["text"], rest(acc, F.greatest(s["start"] - acc["at"], F.lit(0)))).alias("text"))

        def wanted(touching: Column) -> Column:
            start = F.struct(x["start"].alias("at"), F.lit("").alias("text"))
            left = F.aggregate(touching, start, beside, lambda acc: F.concat(acc["text"], rest(acc, F.length(x["match"]))))
            more = F.regexp_replace(left, "^[A-Za-z_-]++=", "").rlike(r"[\p{L}\p{M}\p{N}]")
            address = (x["kind"] == 1) & F.exists(touching, lambda s: s["kind"] == 0)
            return ((F.size(touching) == 0) | more) & (address | let(seen, lambda v: detector.score(v) >= detector.threshold))

        return let(F.array_sort(F.filter(strict, lambda s: (s["start"] < x["end"]) & (s["end"] > x["start"]))), wanted)

    def kind(x: Column) -> Column:
        n = F.length(_digits(x["match"]))
        return F.when(x["kind"] == 0, F.when(x["match"].rlike("^[0-9-]+$"), F.when(n >= 12, 2).otherwise(3)).otherwise(4)).when(x["kind"] == 1, 0).when(n >= 12, 2).otherwise(3)

    def later(acc: Column, x: Column) -> Column:
        return F.when(x["end"] > F.coalesce(F.element_at(acc, -1)["end"], F.lit(0)), F.concat(acc, F.array(x))).otherwise(acc)

    # Of proposals that start together the longest comes first.
    ranked = F.array_sort(F.transform(F.filter(proposed, accepted), lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("back"), kind(x).alias("kind"), x["match"].alias("match"))))
    named = F.transform(ranked, lambda x: F.struct(x["start"].alias("start"), (-x["back"]).alias("end"), x["kind"].alias("kind"), x["match"].alias("match")))
    first = lambda spans: F.aggregate(spans, F.array().cast(_SPAN), lambda acc, x: F.when(F.size(acc) == 0, F.array(x)).otherwise(later(acc, x)))
    return F.when(possible, let(named, first)).otherwise(F.array().cast(_SPAN))


def find_pii(docs: DataFrame, detector: Detector, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Personal data in every document.

    Returns ``doc`` (a struct of the columns in ``keep``, all by default),
    ``body``, ``strict`` (well-formed spans by kind) and ``spans`` (these and
    the accepted proposals), both as arrays of ``start``, ``end`` (exclusive, in
    code points), ``kind`` (place in :data:`KINDS`) and ``match``, in order.
    Null texts count as empty and have no spans. Repeated rows are treated
    alike; an empty table gives an empty result.
    """
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    in_order = lambda spans: F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["match"].alias("match"))))
    rows = docs.select(kept_columns.alias("doc"), body.alias("body"))
    strict = F.when(F.col("body").rlike("[0-9@]"), let(F.col("body"), lambda t: F.concat(*strict_spans(t).values()))).otherwise(F.array().cast(_SPAN))
    found = rows.select("doc", "body", let(strict, lambda s: F.struct(s.alias("strict"), added_spans(F.col("body"), s, detector).alias("added"))).alias("x"))
    return found.select("doc", "body", let(F.col("x"), lambda x: F.struct(
        in_order(x["strict"]).alias("strict"), in_order(F.concat(x["strict"], x["added"])).alias("spans"))).alias("x")).select("doc", "body", "x.*")


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind of the first. Null
    texts stay null. A column ``n_chars`` is set to the new length.
    """
    def cut(acc: Column, x: Column) -> Column:
        skip = F.greatest(x["start"] - acc["at"], F.lit(0))
        overlaps = x["start"] < acc["at"]
        end = F.greatest(x["end"], acc["at"])
        label = F.concat(F.lit("<"), F.upper(F.get(F.array(*map(F.lit, KINDS)), x["kind"])), F.lit(">"))
        return F.struct(end.alias("at"), F.substring(acc["rest"], end - acc["at"] + 1, F.length(acc["rest"])).alias("rest"),
                        F.concat(acc["done"], F.substring(acc["rest"], F.lit(1), skip), F.when(overlaps, "").otherwise(label)).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.col("body").alias("rest"), F.lit("").alias("done"))
    clean = F.when(F.size("spans") == 0, F.col("body")).otherwise(F.aggregate("spans", start, cut, lambda acc: F.concat(acc["done"], acc["rest"])))
    found = find_pii(docs, detector, text).select("doc", clean.alias("clean"))
    changed = {text: F.when(F.col("doc")[text].isNotNull(), F.col("clean"))}
    if "n_chars" in docs.columns and "n_chars" != text:
        changed["n_chars"] = F.length(changed[text]).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in all documents, with counts and a digest of the well-formed ones."""
    found = find_pii(read_table(spark, data_dir, "documents"), fit_detector(spark), keep=["doc_id"])
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("strict", lambda x: x["kind"] == k)).cast("long")
    return found.select("doc.doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
                        F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
