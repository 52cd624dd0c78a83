import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from starloom.llm.languages import LanguageModel, ngram_counts
from starloom.llm.queries import language_report
from starloom.operators.frames import create_literal_df
from tests.llm.prose import (
    add_conflicting_columns,
    collect_column,
    documents,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba de fi go".split(),
    "bb": "ba sch ung ei".split(),
    "cc": "да не ко".split(),
}


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string")


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(1)
    examples = [
        Example(np.array([label, 3 + rng.integers(500)]), np.float32([1, 0.3]), label)
        for label in rng.integers(3, size=600)
    ]
    sparse, dense = [Ftrl(l1=l1).fit(examples, 503, 3) for l1 in (0.5, 0.0)]
    assert sparse[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not sparse[3:].any() and dense[3:].any()
    assert np.abs(Ftrl(l2=50).fit(examples, 503, 3)).max() < np.abs(sparse).max()


def test_temperature_calibration_recovers_logit_scale():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5000, 3))
    labels = [
        rng.choice(3, p=probabilities) for probabilities in np.exp(log_softmax(logits))
    ]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
    assert fit_temperature(np.empty(0), []) == 1


def test_sample_is_bounded_and_stratified_but_idf_uses_all_texts(spark):
    class SizeCheckingFtrl(Ftrl):
        def fit(self, examples, features, classes):
            assert len(examples) <= 30
            return super().fit(examples, features, classes)

    rows = [(generate_text(30, seed, SYLLABLES["aa"]), "aa") for seed in range(998)]
    rows += [(generate_text(30, seed, SYLLABLES["cc"]), "cc") for seed in range(2)]
    model = LanguageModel.fit(
        make_labelled_df(spark, rows), sample_size=30, learner=SizeCheckingFtrl()
    )
    assert model.guess(generate_text(10, 5, SYLLABLES["cc"]))[0] == "cc"
    buckets, doc_frequencies = np.unique(
        np.concatenate([ngram_counts(text)[0] for text, _ in rows]), return_counts=True
    )
    assert model.idf[buckets] == pytest.approx(1 + np.log(1001 / (1 + doc_frequencies)))


def test_handles_edge_case_rows(spark):
    rows = [
        (generate_text(40, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [rows[0], (None, "none"), ("12 34", "digits"), (generate_text(40, 1), None)]
    model = LanguageModel.fit(add_conflicting_columns(make_labelled_df(spark, rows)))
    assert model.languages == list(SYLLABLES)
    padded_text = " " * 2_000_000 + generate_text(30, 77, SYLLABLES["bb"])
    df = add_conflicting_columns(
        documents(spark, [None, "", "1 + 2 😀", "ДАНЕ", "ДАНЕ", padded_text])
    )
    predictions = collect_column(df, model.predict("text"))
    assert [prediction.lang for prediction in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
    ]
    assert [0.5 < prediction.score <= 1 for prediction in predictions] == [
        False
    ] * 3 + [True] * 3
    assert collect_column(df.limit(0), model.predict("text")) == []


def test_fits_empty_and_single_row_training_sets(spark):
    assert LanguageModel.fit(make_labelled_df(spark, [])).guess("word") == ("und", 0.0)
    assert LanguageModel.fit(make_labelled_df(spark, [("ba", "aa")])).guess("word") == (
        "aa",
        1.0,
    )


def test_report_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    report = sorted(language_report(spark, medium_data).collect())
    assert {row.doc_id for row in report if row.held_out} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.97
    )

    masked_labels = pa.array(
        ["xx" if doc_id in held_out else lang for doc_id, lang in labels.items()]
    )
    pq.write_table(
        table.drop("lang").append_column("lang", masked_labels),
        tmp_path / "documents.parquet",
    )
    assert sorted(language_report(spark, str(tmp_path)).collect()) == report
