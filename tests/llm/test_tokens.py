import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rakewell.llm import tokens
from rakewell.llm.documents import BATCH_BYTES_CONF
from rakewell.llm.queries import TRAINING_TOKENIZER
from tests.llm.corpora import generate_language_text, table


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(BATCH_BYTES_CONF, "1")
    yield
    spark.conf.unset(BATCH_BYTES_CONF)


@pytest.mark.parametrize("remembered_bytes", [300, 1 << 20])
def test_token_ids_do_not_depend_on_words_cached_from_earlier_batches(
    spark, tiny_batches, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(
            generate_language_text(rng, 20, language)
            for language in ["aa", "bb", "cc"] * 4
        ),
    ] * 3
    path = tokens.get_vocabulary_path(TRAINING_TOKENIZER)
    pieces = tokens.tokenize_into_pieces(table(spark, enumerate(texts)), path).collect()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sorted(pieces)] == [
        [*encoding.ids, 0] for encoding in encodings
    ]
    assert spark.conf.get(BATCH_BYTES_CONF) == "1"
