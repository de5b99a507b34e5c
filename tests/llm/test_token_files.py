"""Files of token ids: exact round trips and positions."""

import os

import numpy as np
import pytest

from adlens.session import scratch_path

SCHEMA = "doc_id bigint, text string, id string, content int"
# Invented texts with odd white space, signs and letters, a long one, an empty one and none.
TEXTS = [
    (5, "Hello  world\n\n  and   more \n x\t y  "), (1, "  starts with blanks"), (2, None), (3, ""), (4, " "), (9, "don't  stop, it's.　 Éa İx\x1c \x85 q"),
    (7, "word " * 3000), (7, "word " * 3000), (None, "no number"), (8, "a\n b \n"), (6, "<|endoftext|> x<|endoftext|>"), (10, "\U0001f600 end"),
]


def test_numbers_of_all_lengths_round_trip():
    from adlens.llm.token_files import decode_ranks, encode_ranks

    for numbers in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(0, 70000, 7))):
        control, data = encode_ranks(np.array(numbers, np.uint32))
        assert len(control) == -(-len(numbers) // 4)
        found = decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(numbers))
        assert found.tolist() == numbers


def test_common_ids_take_one_byte():
    from adlens.llm.token_files import HEADER, decode_file, encode_file

    ids = np.array([50000] * 1000 + list(range(300)), np.uint32)
    content = encode_file(3, [None, 8], [ids, ids[:2]])
    assert np.frombuffer(content, HEADER, 1)["data"][0] == 1002 + 300 + 45  # ranks from 256 on take two bytes
    sequence, numbers, counts, found = decode_file(content + b"\n")
    assert (sequence, numbers, counts.tolist(), found.tolist()) == (3, [None, 8], [1300, 2], [*ids, 50000, 50000])


@pytest.mark.parametrize("file_ids", [1, 500, 4_000_000])
def test_files_hold_every_id_in_order(spark, file_ids):
    from tokenizers import Tokenizer

    from adlens.llm.token_files import read_token_files, write_token_files

    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(model)
    path = scratch_path(spark, "token-ids")
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], SCHEMA).repartition(3)
    write_token_files(docs, model, path, end_id=2, file_ids=file_ids)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(i for i, _ in TEXTS if i)]
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids in [[*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in TEXTS if i == row.doc_id]
        assert row.start == start
        start += len(ids)


def test_no_documents_give_no_ids(spark):
    from adlens.llm.token_files import read_token_files, write_token_files

    path = scratch_path(spark, "token-ids")
    write_token_files(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_plain_words_around_a_line_end_go_straight_to_the_merges(monkeypatch):
    from tokenizers import Tokenizer

    from adlens.llm import bpe

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    library, whole = Tokenizer.from_str(model), []

    class Recorded:
        model = library.model

        @staticmethod
        def encode(chunk, **options):
            whole.append(chunk)
            return library.encode(chunk, **options)

        @classmethod
        def from_str(cls, _):
            return cls

    monkeypatch.setattr(bpe, "Tokenizer", Recorded)
    plain = [" end.\nStart,", " là\nÉté!", "first\nline", " word", " it.'\ns"]
    others = [" a\n\nb", " \nb", " b\n", " it's\nso", " 12\nmore", " x\n\n\ny", "\n", " a.\n'b"]
    encode = bpe.chunk_encoder.__wrapped__(model)
    assert encode(plain + others) == [library.encode(c, add_special_tokens=False).ids for c in plain + others]
    assert whole == others
