"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from foldfit.sources.tables import create_small_dataframe
from tests.compare import explain_plan

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    key _key KEY_ words word position shingle span spans start end n_words n_tokens n_bytes n_epochs
    fingerprint component_id host path cuts kept score rule verdict fit window offset length
    template draw slice side segment fork chosen count digest entry measures left place
""".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école ΣΟΦΟΣ İstanbul ﬁn K",
    "no\u00a0break\u2003em\u0085next\u001fend\u200bzero",
    "emoji 🙂🙂 and 中文 text\x00with\x7fcontrols",
    "line\nline\n\n \nline\r\nLINE\nline",
    "it's #1 & <b>*</b> | 100% $5",
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate a random word sequence that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_test_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def assert_columns_preserved(result_df, docs_df):
    """Assert that a filter preserves the input schema and the values of the extra columns."""
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        set(row) == {"extra"} for row in result_df.select(CLASHING_NAMES).collect()
    )


def assert_no_python_operators(df):
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", explain_plan(df))


def assert_no_text_is_shuffled(df):
    """Assert that no hash shuffle carries text or words. Round-robin repartitioning is allowed."""
    hash_exchanges = [
        node for node in explain_plan(df).split("\n\n") if "hashpartitioning" in node
    ]
    assert hash_exchanges and not [
        node for node in hash_exchanges if re.search(r"\b(text|words)#", node)
    ]


def assert_no_hash_partitioning(df):
    assert "hashpartitioning" not in explain_plan(df)
