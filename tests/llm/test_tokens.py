import json
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm.packing import pack_documents, pack_pieces
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.tokens import WordCache, word_cache

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PIECES = st.sampled_from(["a", "É", "é", "́", "'s", "12", ".", ",", "...", " ", "  ", "\n", "\t", "\x1c", "\xa0", "　", "Σ", "名", "<|endoftext|>", "word"])


@pytest.mark.parametrize("name", FILES)
def test_cached_words_give_the_tokenizer_ids(name, tokenizer_dir, small_docs):
    path = str(tokenizer_dir / name)
    whole, cached = Tokenizer.from_file(path), word_cache(path)
    same = lambda text: np.frombuffer(cached.encode([text])[0], np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(), st.lists(PIECES, max_size=12).map("".join)))
    def check(text):
        assert same(text)

    check()
    assert all(same(r.text) for r in small_docs.select("text").collect() if r.text)


def test_packing_is_gapless_and_wastes_less_than_a_sequence():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.choice([1, 3, 40, 100, 101, 250, 1000]) for _ in range(rng.randint(0, 60))]
        pieces = pack_pieces(sizes, 100)
        assert sorted((d, s + k) for d, s, n, _, _ in pieces for k in range(n)) == [(d, k) for d, n in enumerate(sizes) for k in range(n)]
        places = sorted((q, o + k) for _, _, n, q, o in pieces for k in range(n))
        filled = [sum(q == i for q, _ in places) for i in range(-(-sum(sizes) // 100))]
        assert places == [(i, k) for i, n in enumerate(filled) for k in range(n)] and max(filled, default=0) <= 100


ROWS = [(5, "some text"), (None, None), (2, ""), (2, "twice"), (2, "twice"), (9, "long words " * 30000), (-4, "Éa  b\n")]


def expected(path, end):
    whole = Tokenizer.from_file(path)
    return sorted(((d is not None, d or 0), [*whole.encode(t or "", add_special_tokens=False).ids, end]) for d, t in ROWS)


def test_packed_documents_round_trip(spark, tokenizer_dir):
    path = str(tokenizer_dir / FILES[0])
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, length int")
    pieces = pack_documents(docs.coalesce(1), path, 1024).collect()
    assert sum(len(r.token_bytes) for r in pieces) == 4 * sum(len(ids) for _, ids in expected(path, 0))
    long = sorted((r for r in pieces if r.doc_id == 9), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.token_bytes for r in long), "<u4").tolist()
    assert ((True, 9), ids) in expected(path, 0) and {r.doc_tokens for r in long} == {len(ids)}
    assert pack_documents(docs.limit(0), path).collect() == []


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_round_trip(spark, tokenizer_dir, tmp_path, width):
    path = str(tokenizer_dir / FILES[1])
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    write_token_files(docs, path, f"file:{tmp_path}/corpus", 1, width)
    rows = sorted(read_token_files(spark, str(tmp_path / "corpus")).collect(), key=lambda r: r.start)
    got = [((r.doc_id is not None, r.doc_id or 0), np.frombuffer(r.token_bytes, "<u4").tolist()) for r in rows]
    assert [d for d, _ in got] == sorted(d for d, _ in got) and sorted(got) == expected(path, 1)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert json.loads((tmp_path / "corpus" / "parts.json").read_text())["width"] == width


def test_no_documents_give_no_parts(spark, tokenizer_dir, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_files(docs, str(tokenizer_dir / FILES[1]), str(tmp_path), 1)["parts"] == []
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", FILES)
def test_words_with_odd_letters_and_ends_keep_their_ids(name, tokenizer_dir):
    """Letters that normalizing splits or joins, marks after them, and line ends, in random order."""
    parts = ["a", "The", "é", "ß", "İ", "क़", "ᄀ", "ᅡ", "́", "中", "1", "'s", "'", ".", "$$$", "|>", "<|endoftext|>"]
    draw = random.Random(3)
    texts = ["".join(draw.choices([*parts, " ", "  ", "\n", "\r\n", "\t", "\xa0"], k=draw.randint(0, 25))) for _ in range(5000)]
    path = str(tokenizer_dir / name)
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    cache = word_cache(path)
    found = [ids for low in range(0, len(texts), 500) for ids in cache.encode(texts[low : low + 500])]
    assert found == [np.array(x.ids, np.uint32).tobytes() for x in whole]


def test_words_of_many_texts_are_not_held_at_once(tokenizer_dir):
    cache, text = word_cache(str(tokenizer_dir / FILES[0])), "some words " * 10_000
    cache.encode([text])

    def peak(texts):
        tracemalloc.start()
        assert len(set(cache.encode(texts))) == 1
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size - len(texts) * len(cache.encode([text])[0])

    # The texts together have four times as many words; beside the result they take no more memory.
    assert peak([text + "new"] * 36) < 1.5 * peak([text + "other"] * 9)


def test_new_words_are_learned_without_going_through_all_known_ones(tokenizer_dir):
    class Memory(dict):
        def keys(self):
            raise AssertionError("all known words are read")

    cache = WordCache(str(tokenizer_dir / FILES[0]))
    wanted = cache.encode(["some words, and\nlines"])
    cache._known, cache._ends = Memory(), Memory()
    assert cache.encode(["some words, and\nlines"]) == wanted
