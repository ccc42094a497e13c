import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from eventide.llm import byte_bpe, records
from eventide.llm.crc32c import crc32c
from eventide.llm.durable import new_folder
from eventide.llm.queries import END_ID, RANK_FILE, TOKENIZER_FILE


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def test_merging_equals_the_public_library(ranks):
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = byte_bpe._encoder(RANK_FILE, None, byte_bpe.SPLIT_PATTERN)
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "the", " the,", "it.", "'s", "22", "é", "\u3000", "\x85", "###", "中", "🙂", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    texts.append("".join(draw.choices("abcdethaing", k=100_000)))
    assert encode(texts) == [np.array(own.encode_ordinary(t), "<u4").tobytes() for t in texts]


def test_words_for_the_tokenizers_model_give_its_ids():
    """Made-up texts, in groups that share their pieces."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    encode, draw = records._encoder(TOKENIZER_FILE, None), random.Random(6)
    parts = [" ", "  ", "\n", "\x1c", "\xa0", "\xad", "the", " the,", "it.", "'s", "²2", "é", "\u3000", "###", "中", "🙂", "a\u0301", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    for group in (texts[:2000], texts[1000:]):
        assert encode(group) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in group]


def test_new_words_share_one_call_of_the_tokenizers_model():
    """Made-up words, each in two texts; texts may end in spaces or be missing."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encode, tokenizer = records.TextEncoder(path), Tokenizer.from_file(path)
    merge, given = encode.merge, []
    encode.merge = lambda texts, **options: given.extend(texts) or merge(texts, **options)
    words = " ".join(f"zq{chr(97 + i % 26)}{chr(97 + i // 26)}v" for i in range(400))
    texts = ["", None, words + "  ", words, "it's  ", "«a»", ".", " "]
    assert encode(texts) == [np.array(tokenizer.encode(t or "").ids, "<u4").tobytes() for t in texts]
    assert len(given) == 1 and given[0].count("zqbcv") == 1
    assert (encode([]), encode([None]), encode([""])) == ([], [b""], [b""])


def test_lowest_rank_first_then_leftmost():
    letters = {bytes([b]): b for b in range(256)}
    vocabulary = byte_bpe.ByteBpe(letters | {b"bc": 256, b"ab": 257, b"aa": 258})
    ids = [np.frombuffer(x, "<u4").tolist() for x in vocabulary.encode(["abc", "aaa", "", "ab", "aaaa", "cabc"])]
    assert ids == [[97, 256], [258, 97], [], [257], [258, 258], [99, 97, 256]]


def test_a_new_lower_rank_goes_before_the_rest_of_its_bucket():
    letters = {bytes([b]): b for b in range(256)}
    ranks = letters | {b"xab": 300, b"xabab": 301, b"ab": 302}  # made up: "xab" can only come from "ab"
    own = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    texts = ["xabab", "xababab", "abxabab", "xabxababx"]
    assert byte_bpe.ByteBpe(ranks).encode(texts) == [np.array(own.encode_ordinary(t), "<u4").tobytes() for t in texts]


@pytest.mark.parametrize("seed", range(5))
def test_many_words_merge_as_if_alone_whatever_the_order_of_ranks(seed):
    """Made-up vocabularies in which merges touch, overlap and overtake each other."""
    draw = random.Random(seed)
    tokens = sorted({"".join(draw.choices("abc", k=draw.randint(2, 5))) for _ in range(80)})
    draw.shuffle(tokens)
    ranks = {bytes([b]): b for b in range(256)} | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    own = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = ["".join(draw.choices("abcd", [9, 9, 9, 1], k=draw.randint(1, 20))) for _ in range(2000)]
    words.append("".join(draw.choices("abc", k=2000)))
    assert byte_bpe.ByteBpe(ranks).encode(words) == [np.array(own.encode_ordinary(w), "<u4").tobytes() for w in words]


def test_equal_merges_of_many_words_are_done_at_once(ranks):
    """Made-up words; a merge done alone looks up what its token forms with each neighbour."""
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    counted = Counted(ranks)
    vocabulary = byte_bpe.ByteBpe(counted)
    vocabulary.encode(["zqthezq"])
    before, words = counted.lookups, [f"{a}q{b}{c}ingthe" for a in "bcdfghjk" for b in "lmnpqrst" for c in "uvwxyzae"]
    merges = sum(map(len, words)) - sum(map(len, vocabulary.encode(words))) // 4
    assert counted.lookups - before - len(words) < merges


def test_decoding_gives_the_text_back(odd_docs, no_docs):
    encoded = byte_bpe.encode_texts(odd_docs, RANK_FILE)
    rows = byte_bpe.decode_ids(encoded, RANK_FILE).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows) == sorted(texts)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(no_docs, RANK_FILE), RANK_FILE).count() == 0


def test_checksum_values():
    assert crc32c([b"123456789", b"", bytes(32)]).tolist() == [0xE3069283, 0, 0x8A9136AA]


def test_a_damaged_record_is_refused():
    good = records.frame([b"abcd", b""])
    assert records.unframe(good) == [b"abcd", b""]
    with pytest.raises(ValueError):
        records.unframe([good[0][:-5] + b"x" + good[0][-4:]])


def test_records_hold_the_tokenizers_ids_in_id_order(spark, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    folder = new_folder(spark, "records-test")
    records.write_records(records.tokenised(odd_docs.dropDuplicates(["doc_id"]), TOKENIZER_FILE, END_ID), folder, id_bytes=2)
    index = records.read_index(spark, folder)
    found = {r.doc_id: r for r in records.read_records(index, folder).collect()}
    start = 0
    for row in odd_docs.dropDuplicates(["doc_id"]).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, END_ID], "<u4")
        assert (found[row.doc_id].start, zlib.crc32(found[row.doc_id].ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert records.read_records(index.where("doc_id = 4"), folder).count() == 1
    empty = new_folder(spark, "records-test")
    records.write_records(records.tokenised(no_docs, TOKENIZER_FILE, END_ID), empty)
    assert records.read_records(records.read_index(spark, empty), empty).count() == 0
