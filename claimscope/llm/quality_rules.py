"""Quality rules: text measures, a fixed base check, and a learned list of threshold rules.

The measures are Spark expressions over the whole text, so scoring a corpus runs no Python and
moves no rows. The rules are learned from labelled documents by sequential covering: grow a
conjunction of thresholds that singles out bad documents on one half of the sample, prune it on
the other half, remove what it covers, and repeat. The result is an ordered list that turns into
one conditional expression.

A null text counts as empty. Documents without words fail the base check.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Labelled documents used for learning, at most; they are collected to the driver as six numbers each.
SAMPLE_ROWS = 20_000

FEATURES = ("n_words", "chars_per_word", "symbols_per_word", "dup_lines_per_word", "repeat_share")


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated(words: Column) -> Column:
    """Words inside windows of five words that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda p: F.filter(p, lambda x, i: (
            (x["h"].eqNullSafe(F.get(p, i + 1)["h"])) | ((i > 0) & x["h"].eqNullSafe(F.get(p, F.greatest(i - 1, F.lit(0)))["h"]))))
        at = F.sort_array(F.transform(_bound(placed, twice), lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(at, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")))["n"]

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _bound(F.transform(words, lambda w: F.xxhash64(w)), count))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = F.array_remove(F.split(body, SPACE, -1), "")
    counts = _bound(split, lambda w: F.struct(F.size(w).alias("words"), _repeated(w).alias("repeated")))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    dup_lines = _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (docs.withColumn("_counts", counts)
            .withColumns({
                "n_words": F.col("_counts.words").cast("long"),
                "word_chars": F.length(F.regexp_replace(body, SPACE, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
                "n_dup_lines": dup_lines.cast("long"),
                "n_repeat_words": F.col("_counts.repeated").cast("long")})
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .drop("_counts"))


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"n_words": F.col("n_words").cast("double"), "chars_per_word": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words, "dup_lines_per_word": F.col("n_dup_lines") / words,
            "repeat_share": F.col("n_repeat_words") / words}


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _precision(rule: Rule, rows: list[dict]) -> tuple[float, int]:
    """Share of bad documents among those the rule covers (with one good one assumed), and their number."""
    hit = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
    return sum(hit) / (len(hit) + 1), sum(hit)


def _candidates(rows: list[dict], cuts: int) -> list[Condition]:
    """Thresholds halfway between neighbouring quantiles of each feature, among bad and good rows."""
    found = []
    for name in FEATURES:
        values = sorted({r[name] for r in rows})
        step = max(1, len(values) // cuts)
        edges = {(a + b) / 2 for a, b in zip(values[::step], values[1::step])}
        for bad in (True, False):  # and just outside the range of either class
            own = [r[name] for r in rows if r["bad"] == bad]
            beyond = lambda v, up: [x for x in values if (x > v) == up and x != v]
            for v, up in ((max(own), True), (min(own), False)) if own else ():
                if rest := beyond(v, up):
                    edges.add((v + (min(rest) if up else max(rest))) / 2)
        found += [Condition(name, above, t) for t in sorted(edges) for above in (True, False)]
    return found


def learn_rules(rows: list[dict], min_precision: float = 0.9, min_cover: int = 5, max_rules: int = 12,
                max_conditions: int = 3, cuts: int = 40) -> list[Rule]:
    """Rules that reject bad documents, best first; rows hold the features and ``bad``.

    Returns no rule where the sample is empty or holds one class only.
    """
    grow, prune = rows[::2], rows[1::2]
    rules: list[Rule] = []
    while len(rules) < max_rules and len({r["bad"] for r in grow}) == 2:
        conditions, rule, covered = _candidates(grow, cuts), (), grow
        while len(rule) < max_conditions and not all(r["bad"] for r in covered):
            def gain(c: Condition) -> tuple[float, int]:
                hit = [r["bad"] for r in covered if c.holds(r)]
                share = sum(hit) / (len(hit) + 1)
                return share * share * sum(hit) ** 0.5, sum(hit)
            best = max(conditions, key=gain)
            if len(kept := [r for r in covered if best.holds(r)]) == len(covered):
                break
            rule, covered = (*rule, best), kept
        while len(rule) > 1 and _precision(rule[:-1], prune) >= _precision(rule, prune):
            rule = rule[:-1]
        share, cover = _precision(rule, prune)
        if not rule or cover < min_cover or share < min_precision:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grow, prune))
    return rules


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[dict]:
    """Features and label of up to ``rows`` labelled documents that pass the base check.

    The sample is chosen by a hash of the id, so it is the same on every run. Labels without a
    quality or a document are passed over.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", (F.col("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(rows))
    found = with_measures(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    features = _features()
    picked = found.select("doc_id", "bad", "base_failed", *[features[f].alias(f) for f in FEATURES])
    # Filtering here, not in Spark, keeps the measures above the join: only the sample is measured.
    passed = [r for r in picked.collect() if not r["base_failed"]]
    return [r.asDict() for r in sorted(passed, key=lambda r: (crc32(str(r["doc_id"]).encode()), r["n_words"]))]


def apply_rules(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rejected_by`` (number of the first rule that rejects the document, else null) and ``kept``."""
    features = _features()
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = rule[0].column(features)
        for condition in rule[1:]:
            holds = holds & condition.column(features)
        verdict = F.when(holds, i).otherwise(verdict)
    return (measured.withColumn("rejected_by", F.when(~F.col("base_failed"), verdict))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from the labelled documents and judge every document by them."""
    return apply_rules(with_measures(docs), learn_rules(labelled_sample(docs, labels)))
