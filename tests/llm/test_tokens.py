import random
import string
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Regex, pre_tokenizers

from groundswell.llm import bpe
from groundswell.llm.pre_tokens import build_char_class_table
from groundswell.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from groundswell.llm.token_counts import count_symbols_after_merges, token_count
from groundswell.llm.vocabulary import Vocabulary
from tests.llm.corpora import documents
from tests.support.compare import assert_same_rows

TEXT_FRAGMENTS = [
    *"'stdm 1a!é🙂\n\t\xa0",
    " ",
    "re",
    "ve",
    "ll",
    "aa",
    "..",
    "00",
    "<|endoftext|>",
    "<|",
    "the",
]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_both_bpe_merge_implementations_match_reference_tokenizer(
    vocabulary, library, texts
):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    symbols, lengths, pre_token_indices, pre_tokens_per_text = next(
        vocabulary.pre_tokenize([text.encode() for text in texts])
    )

    counts = segment_sums(
        count_symbols_after_merges(symbols, lengths, vocabulary)[pre_token_indices],
        pre_tokens_per_text,
    )
    ids, sizes = bpe.merge_by_index(symbols, lengths, vocabulary)
    assert (
        to_list_array(
            ids[
                concat_ranges(
                    lengths_to_offsets(sizes)[pre_token_indices],
                    sizes[pre_token_indices],
                )
            ],
            counts,
        ).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_reference_tokenizer(pattern, example):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    runs = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(
        all_chars
    )
    char_classes = build_char_class_table()
    assert "".join(
        map(chr, (char_classes == char_classes[ord(example)]).nonzero()[0])
    ) == "".join(run for run, _ in runs)


def test_counts_encodes_and_decodes_edge_case_rows_in_small_batches(
    odd_docs, odd_rows, vocabulary, library
):
    encoded = odd_docs.withColumn(
        "ids", bpe.encode("text", vocabulary, batch_bytes=2000)
    )
    actual = encoded.select(
        "ids",
        token_count("text", vocabulary, batch_bytes=2000),
        bpe.decode("ids", vocabulary),
    )
    texts = [row["text"] or "" for row in odd_rows]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert_same_rows(
        actual,
        [
            (encoding.ids, len(encoding.ids), text)
            for encoding, text in zip(expected, texts)
        ],
    )


def test_encodes_and_counts_million_character_word(spark, vocabulary, library):
    word = "".join(random.Random(0).choices(string.ascii_letters, k=1_000_000))
    docs = documents(spark, [word])
    ids, count = docs.select(
        bpe.encode("text", vocabulary), token_count("text", vocabulary)
    ).first()
    assert ids == library.encode(word).ids and count == len(ids)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(1)
    id_sequences = [
        [],
        [50256, 60000],
        *([rng.choice([*range(300), 8582]) for _ in range(6)] for _ in range(600)),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 64]]], "ids array<int>"
    ).coalesce(1)
    actual = [text for (text,) in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert actual == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_encodes_invalid_utf8_as_replacement_character(spark, vocabulary, library):
    ids = (
        spark.range(0, 1, numPartitions=1)
        .select(bpe.encode(lit(b"a\xffb").cast("string"), vocabulary))
        .first()[0]
    )
    assert ids == library.encode("a�b").ids


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.load("word_bpe_49k.json")
