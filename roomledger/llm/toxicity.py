"""Toxicity scoring with a weighted finite-state grammar and an insult lexicon extended from labelled documents."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from roomledger.llm.abuse_grammar import (
    IDIOMS,
    INSULT_WEIGHTS,
    LEXICON,
    build_backward_grammar,
    build_grammar,
)
from roomledger.llm.columns import with_struct_fields
from roomledger.llm.steps import StepMaterializer, use_small_batches
from roomledger.operators.relational import skew_join

TOXICITY_THRESHOLD = 0.7
# Clauses more than this many characters apart are scored as separate passages.
PASSAGE_GAP = 1000

# A learned term is a whole word, or a stem of one of these lengths plus a "*" wildcard matching longer words.
STEM_LENGTHS = range(3, 11)
# Minimum count of a term in toxic examples, and minimum ratio of its toxic count to its clean count.
MIN_TOXIC_USES = 6
MIN_ODDS = 3
# Most of a corpus is clean, so clean examples are upweighted if the labels have fewer than this per toxic one.
CLEAN_PER_TOXIC = 5
# Built-in words need less evidence because they were not selected from a large candidate pool.
MIN_BUILT_IN_USES = 3
# Odds at which a term is graded as a slur rather than an insult. Flagging a text takes one slur or two insults.
SLUR_ODDS = 30
# Relative bonus per character, which favours the longer of two terms with similar evidence.
LENGTH_BONUS = 0.02

_IDIOM_PATTERN = "|".join(IDIOMS).replace("'", "['’]")
_TOKEN_PATTERN = re.compile(
    rf"""(?ai:{_IDIOM_PATTERN})(?!['’]?\w)|\w+(?:['’]\w+)*|["“”„«»,:.!?;]"""
)
_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "weight": pa.float64(),
    }
)
_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)}
)

Clause = tuple[int, int, str, float]


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its stems."""
    stems = [concat(substring(word, 1, length), lit("*")) for length in STEM_LENGTHS]
    return F.slice(
        array(word, *stems), 1, greatest(F.length(word) - STEM_LENGTHS[0] + 1, lit(1))
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, steps: StepMaterializer
) -> DataFrame:
    """Return one row per ``example`` with its ``toxic`` label and distinct ``words``."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = steps.materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}_]+"), 0))
    return examples.select(
        xxhash64("text").alias("example"), "toxic", words.alias("words")
    )


def learn_insult_lexicon(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> dict[str, str]:
    """Learn the words and stems that explain the toxic examples, and grade each as ``insult`` or ``slur``.

    A term is a candidate if it is rare in clean examples. Each toxic example contributes only its
    strongest candidate, so that rare words in a heavily duplicated document are not mistaken for insults.
    Identical texts are deduplicated. Labels with a null id or value are ignored, and conflicts resolve to toxic.
    Returns an empty lexicon if there are no clean examples.

    :param labels: rows of ``doc_id`` and ``toxic`` (0 or 1).
    :param max_examples: maximum number of labelled documents to use, sampled by a hash of their id.
        It also limits the broadcast size and the number of terms.
    """
    term = col("term")
    toxic_count = col("bad")
    clean_count = col("good")
    count_exprs = {"bad": count_if("toxic"), "good": count_if(~col("toxic"))}
    with StepMaterializer(docs.sparkSession) as steps:
        examples, totals = steps.measure(
            _build_training_examples(docs, labels, max_examples, steps), **count_exprs
        )
        if not totals["good"]:
            return {}
        clean_weight = max(1, CLEAN_PER_TOXIC * totals["bad"] / totals["good"])

        example_words = examples.select(
            "example", "toxic", explode("words").alias("word")
        )
        word_counts = example_words.groupBy("word").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        term_stats = word_counts.withColumn(
            "term", explode(_word_and_stems(col("word")))
        ).groupBy("term")
        term_stats = term_stats.agg(
            F.sum(toxic_count).alias("bad"),
            (F.sum(clean_count) * clean_weight).alias("good"),
        )
        term_stats = steps.materialize(
            term_stats.where(
                (toxic_count >= MIN_BUILT_IN_USES)
                & (toxic_count >= MIN_ODDS * clean_count)
            )
        )
        term_stats = term_stats.withColumn(
            "grade",
            when(toxic_count >= SLUR_ODDS * (clean_count + 1), "slur").otherwise(
                "insult"
            ),
        )

        toxic_example_terms = example_words.where("toxic").select(
            "example", explode(_word_and_stems(col("word"))).alias("term")
        )
        candidates = skew_join(
            toxic_example_terms,
            term_stats.where(toxic_count >= MIN_TOXIC_USES),
            ["term"],
            "inner",
            ["example"],
        )
        term_score = (toxic_count - MIN_ODDS / 2 * clean_count) * (
            1 + LENGTH_BONUS * F.length(term)
        )
        best_terms = candidates.groupBy("example").agg(
            F.max(struct(term_score, term, "grade")).alias("best")
        )
        built_in_terms = term_stats.where(
            term.isin(f"{LEXICON['insult']} {LEXICON['rude']}".split())
        )
        learned_terms = best_terms.select("best.term", "best.grade").union(
            built_in_terms.select(term, "grade")
        )
        return dict(sorted(learned_terms.distinct().collect()))


def _passage_weights(text: str, clauses: list[Clause]) -> Iterator[float]:
    """Group nearby clauses into passages and yield the weight of each.

    Clauses are deduplicated and summed in descending order of weight, with a decay factor of 0.5 per rank.
    This keeps mild words, or words scattered across a long text, from adding up to a toxic score.
    """
    passages, passage_limit = [], -1
    for start, end, _, weight in clauses:
        if start > passage_limit:
            passages.append({})
        passages[-1][text[start:end]], passage_limit = weight, end + PASSAGE_GAP
    for passage in passages:
        yield sum(
            weight * 0.5**rank
            for rank, weight in enumerate(sorted(passage.values(), reverse=True))
        )


class ClauseScorer:
    """Scores a text by running the grammar over each line. Lines with no hostile word have zero weight and are skipped."""

    def __init__(self, learned_terms: Mapping[str, str] | None = None):
        self._grammar = build_grammar()
        self._backward = build_backward_grammar()
        self._symbols = IDIOMS | {
            word: symbol for symbol, words in LEXICON.items() for word in words.split()
        }
        for term, grade in (learned_terms or {}).items():
            if self._symbols.get(term, grade) in INSULT_WEIGHTS:
                self._symbols[term] = grade
        self._stems = tuple(term[:-1] for term in self._symbols if term.endswith("*"))
        self._hostile = ahocorasick.Automaton()
        for term, symbol in self._symbols.items():
            if symbol in INSULT_WEIGHTS or symbol == "violence":
                self._hostile.add_word(term.removesuffix("*"), term)
        self._hostile.make_automaton()

    def _symbol(self, token: str) -> str:
        token = token.lower().replace("’", "'")
        if token not in self._symbols and token[:-1].startswith(self._stems):
            token = max(filter(token[:-1].startswith, self._stems)) + "*"
        return self._symbols.get(token, "word")

    def _weighed(self, symbols: list[str]) -> Iterator[tuple[str, float]]:
        """Return the grammar's output for each symbol, with the forward and backward weights summed."""
        if "quote" not in symbols:
            return self._grammar.run(symbols)
        symbols, backward_weights = zip(
            *reversed(list(self._backward.run(reversed(symbols))))
        )
        return (
            (symbol, weight + backward_weight)
            for (symbol, weight), backward_weight in zip(
                self._grammar.run(symbols), backward_weights
            )
        )

    def _clauses(self, text: str, start: int, end: int) -> Iterator[Clause]:
        tokens = list(_TOKEN_PATTERN.finditer(text, start, end))
        clause_start, clause_weight, output_symbols = 0, 0.0, set()
        for index, (symbol, weight) in enumerate(
            self._weighed([self._symbol(token[0]) for token in tokens])
        ):
            clause_weight += weight
            output_symbols.add(symbol)
            if symbol == "stop" or index == len(tokens) - 1:
                if clause_weight:
                    kind = next(
                        kind
                        for kind in ("threat", "insult", "mention")
                        if kind in output_symbols
                    )
                    yield tokens[clause_start].start(), tokens[
                        index
                    ].end(), kind, clause_weight
                clause_start, clause_weight, output_symbols = index + 1, 0.0, set()

    def __call__(self, text: str) -> tuple[float, list[Clause]]:
        """Return the score of the most toxic passage, and all matched clauses."""
        clauses, start = [], 0
        for line in text.split("\n"):
            if any(self._hostile.iter(line.lower())):
                clauses.extend(self._clauses(text, start, start + len(line)))
            start += len(line) + 1
        return 1 - math.exp(-max(_passage_weights(text, clauses), default=0)), clauses


def score_toxicity(
    docs: DataFrame, learned_terms: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, and the ``clauses`` that explain it.

    A clause has a ``start`` and ``end`` in code points, a ``kind`` (threat, insult or mention) and a
    ``weight``. Scores depend only on the text, so ids and duplicates have no effect and there is no shuffle.
    A null or empty text scores 0. Other columns are preserved unless they share an output column's name.

    :param learned_terms: terms from ``learn_insult_lexicon``. If omitted, only the built-in lexicon is used.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(learned_terms)
        for texts in batches:
            yield pa.array(
                [
                    scorer((text.as_py() or b"").decode(errors="replace"))
                    for text in texts
                ],
                _SCORE_RESULT_TYPE,
            )

    return with_struct_fields(docs, score_batches(col("text").cast("binary")))


def drop_toxic(
    docs: DataFrame,
    learned_terms: Mapping[str, str] | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")), learned_terms
    )
    return scored.where(col("score") < threshold).select("row.*")
