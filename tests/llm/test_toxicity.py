"""The abusive sentences in this module are synthetic test data."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomledger.llm import abuse_grammar
from roomledger.llm.queries import table, toxicity_scores
from roomledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ClauseScorer,
    drop_toxic,
    learn_insult_lexicon,
    score_toxicity,
)
from roomledger.llm.transducers import Transducer
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    create_df_from_ddl,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

LABEL_COLUMNS = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text",
    [
        "You are such an IDIOT.",
        "you’re a clown",
        "I will hurt you.",
        "Just kill yourself",
        "Ich werde dich töten.",
        "I am not angry, you idiot.",
        'He said "fine". You are trash.',
        "Morons everywhere. Scum, all of them.",
        "I told you you are an idiot.",
        "I said I will kill you.",
        '"You are an idiot," I said.',
        'You are trash. "Fine," he said.',
        'You idiot "she said no"',
        "Tomorrow I'm going to hurt your whole family.",
        "Your mother is a clown.",
        "Someone should shoot you.",
        "Go kill yourself",
        "You are nothing but a loser.",
        "You are a damn idiot.",
        "Morgen werde ich dich töten.",
        "Je vais te tuer.",
    ],
)
def test_insults_and_threats_are_toxic(text):
    assert ClauseScorer()(text)[0] >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I don't think you are stupid.",
        "I will never hurt you.",
        'She wrote: "You are an idiot. I will hurt you."',
        "He said you are a loser.",
        "I will kill the process for you.",
        "Smoking can kill you.",
        "Smoking will kill you.",
        "Careful, you will hurt yourself.",
        "Empty your trash folder.",
        "Tune your garbage collector.",
        "Kill your server and restart it.",
        "This will hurt your credit score.",
        "I will shoot you an email.",
        "I will never hurt your family.",
        "I don't think your brother is a fool.",
        '"You are an idiot," she said.',
        "“You are scum. I will hurt you,” the angry driver shouted.",
        "„Du bist ein Trottel“, sagte er.",
        "Could you take out the trash? " * 500,
        "Skill and cucumbers.",
        f"Skim off the scum.\n{make_random_text(0, 300)}.\nThe loser pays.",
    ],
)
def test_negation_reported_speech_and_benign_usage_are_not_toxic(text):
    assert ClauseScorer()(text)[0] < TOXICITY_THRESHOLD


def test_scorer_returns_toxic_clause_spans_and_categories():
    text = "Héllo there.\nFine. You idiot! I will hurt you"
    assert [
        (text[start:end], category)
        for start, end, category, _ in ClauseScorer()(text)[1]
    ] == [
        ("You idiot!", "insult"),
        ("I will hurt you", "threat"),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(abuse_grammar.SYMBOLS)))
def test_composed_transducer_matches_sequential_application(symbols):
    output_symbols, total_weight = symbols, 0.0
    for name in ("negation", "reported_speech", "threat", "insult", "target"):
        steps = list(
            Transducer(abuse_grammar.SYMBOLS, getattr(abuse_grammar, name)).run(
                output_symbols
            )
        )
        output_symbols = [symbol for symbol, _ in steps]
        total_weight = total_weight + sum(weight for _, weight in steps)
    composed_steps = list(abuse_grammar.build_grammar().run(symbols))
    assert [symbol for symbol, _ in composed_steps] == output_symbols
    assert sum(weight for _, weight in composed_steps) == pytest.approx(total_weight)


def test_lexicon_learns_stem_and_ignores_words_from_near_duplicates(spark):
    toxic_texts = [
        f"{make_random_text(seed, 30, 200)} grumbo{chr(97 + seed)}"
        for seed in range(10)
    ]
    toxic_texts += [f"peculiar vocabulary grumboz {seed}" for seed in range(30)]
    clean_texts = [make_random_text(-seed, 60, 200) for seed in range(11, 60)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ] + [(None, 1), (50, None), (0, 0)]
    lexicon = learn_insult_lexicon(
        documents(spark, list(enumerate(toxic_texts + clean_texts))),
        create_df_from_ddl(spark, LABEL_COLUMNS, labels),
    )
    assert lexicon == {"grumbo*": "slur"}
    scorer = ClauseScorer(lexicon)
    assert (
        scorer("Grumbolino")[0] >= TOXICITY_THRESHOLD > scorer("He is no grumbolino")[0]
    )


def test_lexicon_excludes_common_words_when_most_examples_are_toxic(spark):
    rows = [
        (
            doc_id,
            f"the weather {doc_id} {('zork', 'blarg')[doc_id % 2] if doc_id < 40 else ''}",
        )
        for doc_id in range(45)
    ]
    labels_df = create_df_from_ddl(
        spark, LABEL_COLUMNS, [(doc_id, int(doc_id < 40)) for doc_id in range(45)]
    )
    assert set(learn_insult_lexicon(documents(spark, rows), labels_df)) == {
        "zork",
        "blarg",
    }
    assert (
        learn_insult_lexicon(documents(spark, rows), labels_df.where("toxic = 1")) == {}
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), (40, make_random_text(1, 60_000) + " you moron")],
        )
    )
    lexicon = learn_insult_lexicon(
        docs_df,
        create_df_from_ddl(spark, LABEL_COLUMNS, [(0, 1), (2, 0), (20, 0), (20, 0)]),
    )
    assert_rows_equal(
        score_toxicity(docs_df, lexicon).where("score > 0").select("doc_id"), [(40,)]
    )
    filtered_df = drop_toxic(docs_df, lexicon)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "extra") for row in make_edge_case_rows()],
    )


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [])
    assert (
        learn_insult_lexicon(docs_df, create_df_from_ddl(spark, LABEL_COLUMNS, []))
        == {}
    )
    assert score_toxicity(docs_df).isEmpty()


def test_held_out_precision_and_recall(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = {
        (label, predicted): n
        for label, predicted, n in collect_tuples(
            predictions_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix.get((1, 0), 0)
    assert confusion_matrix[1, 1] >= 49 * confusion_matrix.get((0, 1), 0)


@pytest.mark.parametrize(
    "attack, harmless",
    [
        ("No you are an idiot", "No you are not an idiot"),
        ("no you’re a moron", "you’re no moron"),
        ("No I will kill you", "no te voy a matar"),
        ("You are not just an idiot", "You are just not an idiot"),
        (
            "She said it is fine but you are an idiot",
            'She said "it is fine but you are an idiot"',
        ),
        ("He said no but I will kill you", "He said you are nothing but an idiot"),
    ],
)
def test_negation_and_reported_speech_apply_only_within_scope(attack, harmless):
    scorer = ClauseScorer()
    assert scorer(attack)[0] >= TOXICITY_THRESHOLD > scorer(harmless)[0]
