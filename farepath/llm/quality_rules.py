"""Quality filtering by fixed rules and a learned decision list.

Text statistics and the decision itself are Spark expressions. The list is
learned from labelled statistics by sequential covering: a conjunction of
thresholds is grown on two thirds of the rows until it covers no good text,
pruned on the rest, and the rejected texts that it covers are set aside before
the next one is grown.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farepath.llm.frames import written

SPACE = r"[\\x20\\x09-\\x0D]"
WORD = r"[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: How many labelled rows the list is learned from at most.
LEARNING_ROWS = 20_000
#: How often a rule may err on the rows that it was not grown on.
PRECISION = 0.95
THRESHOLDS = 64

# Each value is computed once and bound to a name by a one-element transform.
# Words of windows that occur again: windows are sorted by hash, those with an
# equal neighbour are put back in order, and each adds the words not yet counted.
_REPEATS = """
transform(array(sort_array(transform(h, (x, i) -> named_struct('x', x, 'i', i)))), s ->
  aggregate(
    sort_array(transform(
      filter(s, (e, j) -> (j > 0 AND s[greatest(j - 1, 0)].x = e.x) OR (j < size(s) - 1 AND s[least(j + 1, size(s) - 1)].x = e.x)),
      e -> e.i)),
    named_struct('n', 0, 'last', -3),
    (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i),
    a -> a.n))[0]"""
_WORD_STATISTICS = f"""
transform(array(filter(split(coalesce(text, ''), '{SPACE}+'), w -> w <> '')), w -> named_struct(
  'n_words', size(w),
  'word_chars', char_length(array_join(w, '')),
  'n_repeat_words', CASE WHEN size(w) < 4 THEN 0 ELSE
    transform(array(transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))), h ->
      CASE WHEN size(array_distinct(h)) = size(h) THEN 0 ELSE {_REPEATS} END)[0] END))[0]"""
_REPEATED_LINES = f"""
transform(array(filter(split(coalesce(text, ''), '\\\\n'), l -> l RLIKE '{WORD}')), l -> size(l) - size(array_distinct(l)))[0]"""

#: What the learned conditions may look at, by name.
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "words": "CAST(n_words AS DOUBLE)",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (bigint; columns of these names are replaced).

    Words are what white space separates. n_repeat_words counts the words inside
    three-word windows that occur more than once in the text. Null counts as empty.
    """
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    words = docs.drop(*own).withColumn("_words", F.expr(_WORD_STATISTICS))
    return words.withColumns({
        "n_words": F.col("_words.n_words").cast("bigint"),
        "word_chars": F.col("_words.word_chars").cast("bigint"),
        "n_symbols": F.expr(f"regexp_count(coalesce(text, ''), '{SYMBOLS}')").cast("bigint"),
        "n_dup_lines": F.expr(_REPEATED_LINES).cast("bigint"),
        "n_repeat_words": F.col("_words.n_repeat_words").cast("bigint"),
    }).drop("_words")


def base_failed() -> Column:
    """Texts of under 50 words, or with more than half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above or not above ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]
Row = tuple[dict[str, float], bool]


def _candidates(rows: list[Row]) -> list[Condition]:
    """Conditions midway between neighbouring values, at most THRESHOLDS for each feature."""
    found = []
    for feature in FEATURES:
        values = sorted({row[feature] for row, _ in rows})
        if len(values) > THRESHOLDS:
            values = sorted({values[i * (len(values) - 1) // THRESHOLDS] for i in range(THRESHOLDS + 1)})
        for low, high in zip(values, values[1:], strict=False):
            found += [Condition(feature, above, (low + high) / 2) for above in (True, False)]
    return found


def _covered(rule: Rule, rows: list[Row]) -> list[Row]:
    return [r for r in rows if all(c.holds(r[0]) for c in rule)]


def _bad(rows: list[Row]) -> int:
    return sum(bad for _, bad in rows)


def _grow(rows: list[Row]) -> Rule:
    """Adds the condition that gains most information until only bad rows are covered."""
    rule: Rule = ()
    while 0 < _bad(rows) < len(rows):
        share = math.log2(_bad(rows) / len(rows))
        best, gain, left = None, 1e-9, rows
        for condition in _candidates(rows):
            own = _covered((condition,), rows)
            if (bad := _bad(own)) and (more := bad * (math.log2(bad / len(own)) - share)) > gain:
                best, gain, left = condition, more, own
        if best is None:
            break
        rule, rows = (*rule, best), left
    return rule


def _prune(rule: Rule, rows: list[Row]) -> Rule:
    """The beginning of the rule that tells bad from good best on rows that it was not grown on."""
    def worth(part: Rule) -> float:
        own = _covered(part, rows)
        return (2 * _bad(own) - len(own)) / max(1, len(own))

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)


def learn_rules(rows: list[Row], precision: float = PRECISION) -> list[Rule]:
    """An ordered list of conjunctions that reject bad rows; empty where no rule is precise enough."""
    grow = [r for i, r in enumerate(rows) if i % 3]
    held_out = rows[::3]
    rules: list[Rule] = []
    while _bad(grow):
        rule = _grow(grow)
        if not rule:
            break
        rule = _prune(rule, held_out)
        own, seen = _covered(rule, held_out), _covered(rule, grow)
        if not own or _bad(own) < precision * len(own) or _bad(seen) < precision * len(seen):
            break
        rules.append(rule)
        grow, held_out = ([r for r in part if not all(c.holds(r[0]) for c in rule)] for part in (grow, held_out))
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that applies rejects."""
    verdict = F.when(F.lit(False), True)
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.expression()
        verdict = verdict.when(holds, True)
    return verdict.otherwise(False)


def rules_from_labels(docs: DataFrame, labels: DataFrame, learning_rows: int = LEARNING_ROWS) -> list[Rule]:
    """Rules learned from at most ``learning_rows`` rows of ``labels``, those with the lowest hashes of their ids."""
    known = (labels.select(F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("_bad")).dropna()
             .orderBy(F.xxhash64("_id"), "_id", "_bad").limit(learning_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    # Written first, or the filter would be evaluated on all documents before the join.
    passed = with_text_statistics(written(texts, "labelled-texts")).filter(~base_failed())
    rows = passed.select("_bad", "_id", *(F.expr(v).alias(k) for k, v in FEATURES.items())).collect()
    rows.sort(key=lambda r: tuple(r))
    return learn_rules([({k: r[k] for k in FEATURES}, r["_bad"]) for r in random.Random(0).sample(rows, len(rows))])


def judge_documents(docs: DataFrame, labels: DataFrame, learning_rows: int = LEARNING_ROWS) -> DataFrame:
    """``docs`` with text statistics, ``base_failed`` and ``kept`` (false where a fixed or a learned rule rejects).

    ``labels`` (doc_id, quality: 1 good, 0 bad) covers some documents; rows with
    a null in either column teach nothing. Without usable labels the fixed rules
    decide alone.
    """
    rules = rules_from_labels(docs, labels, learning_rows)
    judged = with_text_statistics(docs).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected(rules))
