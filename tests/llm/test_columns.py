from pyspark.sql.functions import lit

from starloom.llm.languages import LanguageModel
from starloom.llm.licenses import scan_licenses
from starloom.llm.pii import redact_pii
from starloom.llm.quality import fit_log_ratios, importance_weight
from starloom.llm.queries import default_tokenizer


def test_python_udfs_handle_invalid_utf8(spark):
    # Intentionally malformed text: 0xff is not valid UTF-8.
    invalid_text = lit(b"ab \xff a@b.example").cast("string").alias("text")
    df = (
        spark.range(1)
        .select(invalid_text)
        .selectExpr("*", "'aa' AS lang", "true AS target")
    )
    result_df = df.select(
        redact_pii("text"),
        scan_licenses("text").n_words,
        default_tokenizer(spark).round_trip("text").decoded.cast("string"),
        LanguageModel.fit(df).predict("text").lang,
        importance_weight("text", fit_log_ratios(df)).n_grams,
    )
    assert result_df.first() == (
        "ab \ufffd [EMAIL]",
        5,
        "ab \ufffd a@b.example",
        "aa",
        10,
    )
