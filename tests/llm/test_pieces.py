import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from matchframe.llm.pieces import UNSAFE_CHAR_PATTERN, WordCachingEncoder


@pytest.fixture(scope="module")
def definition(tokenizer_dir) -> str:
    return Path(tokenizer_dir, "byte_bpe_50k.json").read_text(encoding="utf-8")


def assert_ids_match_tokenizer(encoder: WordCachingEncoder, texts: list[str]) -> None:
    expected = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encoding.ids for encoding in expected
    ]


def test_pretokenization_matches_tokenizer_for_all_safe_characters(definition):
    encoder = WordCachingEncoder(definition)
    safe_chars = UNSAFE_CHAR_PATTERN.sub("", "".join(map(chr, range(0xD800))))
    assert encoder.by_rank is not None
    assert_ids_match_tokenizer(
        encoder,
        [
            f"a{c}'s 1{c}2 !{c}'t  {c}{c}\n\n{c}"
            for c in safe_chars + "\u0870\U0001f600"
        ],
    )


def test_merges_match_tokenizer_for_all_tokens_and_random_token_pairs(definition):
    encoder = WordCachingEncoder(definition)
    rng = random.Random(0)
    tokens = encoder.tokenizer.decode_batch(
        [[token_id] for token_id in range(encoder.tokenizer.get_vocab_size())]
    )
    assert_ids_match_tokenizer(
        encoder, tokens + [token + rng.choice(tokens).strip() for token in tokens]
    )


def test_falls_back_to_tokenizer_when_merges_are_not_in_id_order(definition):
    reordered = json.loads(definition)
    reordered["model"]["merges"].reverse()
    encoder = WordCachingEncoder(json.dumps(reordered))
    assert encoder.by_rank is None
    assert_ids_match_tokenizer(encoder, ["The order of merges matters."])


def test_very_long_character_runs_match_tokenizer(definition):
    assert_ids_match_tokenizer(
        WordCachingEncoder(definition), [" " * 1_100_000 + "end", "ab" * 100_000]
    )
