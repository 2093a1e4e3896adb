import os
from pathlib import Path
from random import Random
from typing import NamedTuple

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents, generate_text
from thermolake.llm.piece_encoding import decode_ids, encode
from thermolake.llm.piece_lattice import Lattice
from thermolake.llm.pieces import DEFAULT_MODEL_FILE, PieceModel
from thermolake.llm.token_counts import token_count


class Tokenizer(NamedTuple):
    model: PieceModel
    library: SentencePieceProcessor


def load_default_proto():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
    )


def loaded(proto, model_dir):
    (model_dir / "pieces.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    return Tokenizer(PieceModel.load(model_dir / "pieces.model"), processor)


@pytest.fixture(scope="module")
def bpe(tmp_path_factory):
    return loaded(load_default_proto(), tmp_path_factory.mktemp("bpe"))


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Build a unigram tokenizer with the default vocabulary, random scores and space trimming."""
    proto, rng = load_default_proto(), Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in proto.pieces:
        piece.score = -rng.uniform(4, 12)
    return loaded(proto, tmp_path_factory.mktemp("unigram"))


def generate_edge_case_texts(model):
    """Generate texts covering prose, all pieces concatenated, and repeated or unknown characters."""
    rng = Random(2)
    pieces = rng.sample([piece.text for piece in model.pieces], len(model.pieces))
    texts = [generate_text(rng) for _ in range(20)]
    texts += ["".join(pieces[start : start + 8]) for start in range(0, len(pieces), 8)]
    texts += [
        f"a{pattern * repeats}b"
        for pattern in (" ", "-", "=", "a", "ab", "\n")
        for repeats in range(70)
    ]
    texts += ["".join(rng.choices(" .-=*/aelst\r", k=30)) for _ in range(300)]
    return [
        *texts,
        " leading",
        "trailing  ",
        "\U0001f9ff\u0d9e x\t<s></s><0x41>",
        "mark\u2581ed",
    ]


def test_bpe_ids_and_counts_match_sentencepiece(spark, bpe):
    texts = generate_edge_case_texts(bpe.model)
    expected = bpe.library.encode(texts)
    df = documents(spark, texts)
    encoded = encode(
        df, bpe.model, frequent_words=500, sampled_documents=1000
    ).toArrow()
    encoded = encoded.sort_by("doc_id").to_pydict()
    assert encoded["ids"] == expected
    assert encoded["round_trips"] == ["\u2581" not in text for text in texts]
    token_counts = collect_by_doc_id(
        df.withColumn("tokens", token_count("text", bpe.model)), "tokens"
    )
    assert token_counts == encoded["n_tokens"] == list(map(len, expected))


def test_unigram_ids_and_counts_match_sentencepiece_ignoring_order(spark, unigram):
    """Token order is ignored because tied best paths can order the same pieces differently."""
    texts = generate_edge_case_texts(unigram.model)
    expected = unigram.library.encode(texts)
    df = documents(spark, texts)
    actual = collect_by_doc_id(encode(df, unigram.model), "ids")
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    assert list(map(unigram.library.decode, actual)) == list(
        map(unigram.library.decode, expected)
    )
    counts_df = df.withColumn("tokens", token_count("text", unigram.model))
    assert collect_by_doc_id(counts_df, "tokens") == list(map(len, expected))


def test_edge_case_rows_round_trip(spark, bpe):
    df = corpora.create_edge_case_documents(spark)
    rows = [(doc_id, text or "") for doc_id, text in corpora.EDGE_CASE_ROWS]
    encoded_df = encode(df, bpe.model, frequent_words=0)
    actual = encoded_df.select(
        "doc_id", "ids", decode_ids("ids", bpe.model), "round_trips"
    ).collect()
    expected = [(doc_id, bpe.library.encode(text), text, True) for doc_id, text in rows]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)
    actual_counts = df.select("doc_id", token_count("text", bpe.model)).collect()
    expected_counts = [(doc_id, len(ids)) for doc_id, ids, *_ in expected]
    assert corpora.sort_rows(actual_counts) == corpora.sort_rows(expected_counts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_tokens(spark, bpe, texts):
    df = documents(spark, texts)
    assert collect_by_doc_id(encode(df, bpe.model), "ids") == [[]] * len(texts)
    assert collect_by_doc_id(
        df.withColumn("n", token_count("text", bpe.model)), "n"
    ) == [0] * len(texts)


def test_decode_handles_null_control_and_invalid_ids(spark, bpe):
    hello_ids = bpe.library.encode("hello")
    lead_byte_id = bpe.library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 99_999],
        [*hello_ids, lead_byte_id],
    ]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id INT, ids ARRAY<INT>")
    texts = collect_by_doc_id(
        df.withColumn("text", decode_ids("ids", bpe.model)), "text"
    )
    assert texts == [None, "", "hello", "hello \u2047  \u2047 ", "hello\ufffd"]


def test_lattice_plan_has_no_python_udf_or_extra_shuffle(spark, bpe, capsys):
    words_df = (
        spark.range(9).selectExpr("concat('word', id) AS word").repartition("word")
    )
    Lattice(spark, bpe.model).best_paths(words_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_rejects_model_without_byte_fallback(tmp_path):
    proto = load_default_proto()
    proto.trainer_spec.byte_fallback = False
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(tmp_path / "lossy.model")
