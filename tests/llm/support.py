"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
import zlib
from functools import cache

from tokenizers import Tokenizer

from wikiframes.llm.tokens import tokenizer_file
from wikiframes.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = [int(vocab_size ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "".join("aeioubdkst"[int(digit)] for digit in str(word_id)) + "x"
        for word_id in word_ids
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_documents():
    """Return rows covering null IDs and text, blank and very long text, duplicate rows and IDs, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (None, generate_text(1, 30)),
        (None, None),
        *[(4, generate_text(2, 40))] * 2,
        (5, generate_text(3, 25)),
        (5, generate_text(4, 25)),
        (6, generate_text(5, 60_000)),
        (7, "z" * 20_000),
        (
            -(2**63),
            "Ünï çödé\u00a0 😀 \u2003 \x00 \x1c <|endoftext|>  it's\n\n 1,5 \u0085 ",
        ),
        (2**63 - 1, "one"),
    ]


def create_documents_df(spark, rows, extra_columns=()):
    """Create a multi-partition ``(doc_id, text)`` DataFrame, adding ``extra_columns`` to test name collisions."""
    extra_exprs = [f"'extra' AS `{name}`" for name in extra_columns]
    return (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def token_ids(text, end_id, name="byte_bpe_50k.json"):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
