"""Text operators against plain Python versions of the same rules, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, token_files
from tessera.llm.language import UNKNOWN, identify, training_samples
from tessera.llm.line_runs import LineRuns, drop_common_lines
from tessera.llm.order_minhash import near_duplicates, shingle_counts, shingles
from tessera.llm.queries import tokenizer_file
from tessera.llm.source_mix import mix, word_count
from tessera.llm.words import SPLIT_PATTERN, WordByWord
from tessera.session import new_work_path

# Texts made up for these tests.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n new\tline ",
    "don't 'S x² ½ ª _a_ 12ab",
    "日本語 テスト 😀é",
    "a\x1cb \x1c c \x85 d  　e",
    "ab" * 3000,
    " " * 500 + "x",
    "<|endoftext|> plain text",
]


def letters(seed: int, count: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(count))


def with_clashing_columns(frame):
    """Extra columns named like those the operators use inside."""
    names = ["line", "key", "place", "bucket", "print", "size", "count", "rank", "file", "host", "found", "copies", "level"]
    return frame.withColumns({name: F.lit("mine") for name in names if name not in frame.columns})


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [*enumerate(ODD_TEXTS + [letters(1, 200)] * 2), (3, ODD_TEXTS[3]), (None, "no id")]
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).cache()


def test_own_encoding_equals_tiktoken_and_decodes_back(odd_docs):
    ranks_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding(
        "reference", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_file), special_tokens={}
    )
    ids = odd_docs.withColumn("ids", byte_bpe.encode("text", ranks_file))
    for row in ids.withColumn("back", byte_bpe.decode("ids", ranks_file)).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_merges_in_long_and_awkward_runs_equal_tiktoken():
    """Runs of syllables whose merges compete, alone and thousands of characters long."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    syllables = ["st", "il", "ab", "an", "e", "t", "ing", "th", "o", "a"]
    pieces = ["".join(rng.choices(syllables, k=rng.randrange(2, 40))) for _ in range(3000)]
    pieces += ["ab" * 5000, "a" * 9999, "".join(rng.choices("ACGT", k=20_000))]
    merged = byte_bpe.RankQueue(ranks).merge([piece.encode() for piece in pieces])
    for piece, ids in zip(pieces, merged, strict=True):
        if piece.encode() not in ranks:
            assert list(memoryview(ids).cast("I")) == reference.encode_ordinary(piece)


def test_token_files_hold_the_library_s_ids_in_order(spark, odd_docs):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    docs, folder = odd_docs.where("doc_id is not null"), new_work_path(spark, "test-tokens")
    token_files.write_tokens(docs, folder, tokenizer_path)
    start = 0
    expected = []
    for row in sorted(docs.select("doc_id", "text").collect()[:], key=lambda row: row.doc_id):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(packed)))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_positions(spark, folder).collect())) == expected


def test_a_word_is_encoded_once_for_many_texts():
    encoded = []
    words = WordByWord(lambda word: encoded.append(word) or word.encode("utf-32-le"), limit=0)
    texts = ["one two two", None, "", "so  loose ", "two", " two\n", "a two"]
    found = words.id_lists(pa.array(texts), ending=bytes(4))
    assert found.to_pylist() == [[*map(ord, text or ""), 0] for text in texts]
    assert encoded.count(" two") == 1


def cleaned_by_rule(docs: list[tuple], min_chars: int, min_docs: int) -> dict:
    """Lines that stay, straight from the rule."""
    space = " \t\n\x0b\x0c\r"
    fold = {upper: upper + 32 for upper in range(65, 91)}
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(space).translate(fold)].add(doc_id)
    result = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [line.strip(space).translate(fold) for line in lines]
        kept = [
            line
            for line, key in zip(lines, keys, strict=True)
            if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == doc_id
        ]
        result[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


@pytest.mark.parametrize("batches", [1, 4, 8])
def test_common_lines_go_from_all_but_the_last_document(spark, batches):
    rng = random.Random(batches)
    pool = [f"{'É' if n % 3 else 'e'}xample Line {n}" for n in range(12)] + ["", "short", "\t", "ÀB" * 9]
    docs = [(n, "\n".join(rng.choice([str.upper, str, " {}\r".format])(rng.choice(pool)) for _ in range(rng.randint(1, 9)))) for n in range(60)]
    docs += [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join([pool[0]] * 400))]
    frame = with_clashing_columns(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = drop_common_lines(frame, new_work_path(spark, "test-lines"), batches, min_chars=10, min_docs=5, fanout=2)
    found = {row.doc_id: (row.n_lines, row.n_dropped, row.text or "") for row in rows.collect()}
    assert found == cleaned_by_rule(docs, 10, 5)
    assert rows.where("line = 'mine'").count() == len(docs)


def test_batches_in_any_order_give_each_line_one_place_in_the_runs(spark):
    runs = LineRuns(spark, new_work_path(spark, "test-lines"), min_chars=1, min_docs=3, fanout=2)
    batches = [[(9, "a\nb\nb"), (8, "c")], [(5, "a\nd"), (6, "d\nd")], [(1, "a\nb")], [], [(20, "b\ne"), (21, None)], [(3, "e"), (4, "d")]]
    for batch in batches:
        runs.add(spark.createDataFrame(batch, "doc_id long, text string"))
        places = runs._rows().where("not seen")
        assert places.count() == places.select("high", "low").distinct().count()
    assert places.count() == 5
    assert sorted(row.last_doc for row in runs.common().collect()) == [6, 9, 20]


def test_near_copies_share_a_class_and_others_stay_alone(spark):
    base = [letters(seed, 300) for seed in range(4)]

    def edited(text: str, every: int) -> str:
        return " ".join("changed" if place % every == every - 1 else word for place, word in enumerate(text.split()))

    shuffled = base[3].split()
    docs = [
        (1, base[0]),
        (2, base[0]),
        (3, edited(base[0], 100)),
        (4, base[0].upper() + "!"),
        (5, base[1]),
        (6, edited(base[1], 6)),  # every sixth word: too far apart
        (7, None),
        (8, ""),
        (9, "..."),
        (10, "one two"),
        (11, "One two."),
        (12, base[3]),
        (13, " ".join(shuffled[150:] + shuffled[:150])),  # the same passages in another order
        (14, base[2] + " " + letters(9, 3000)),
        (15, "again " * 5000),
    ]
    frame = with_clashing_columns(spark.createDataFrame(docs, "doc_id long, text string"))
    classes = {row.doc_id: row.class_id for row in near_duplicates(frame).collect()}
    assert classes == {n: n for n, _ in docs} | {2: 1, 3: 1, 4: 1, 11: 10}


def test_every_member_of_a_large_family_is_found(spark):
    base = letters(5, 200).split()
    rng = random.Random(7)
    family = []
    for n in range(300):
        words = list(base)
        for place in rng.sample(range(200), 2):
            words[place] = f"w{rng.random()}"
        family.append((1000 - n, " ".join(words)))
    family.append((5000, " ".join(base)))
    frame = spark.createDataFrame(family, "doc_id long, text string").repartition(4)
    rows = near_duplicates(frame).collect()
    assert {row.class_id for row in rows} == {701}
    assert [row.doc_id for row in rows if row.kept] == [701]


def test_near_copies_among_pages_of_one_template_are_found(spark):
    # Made-up pages: most of each is the template, and every second one is a copy of the page before with some changes.
    template, rng, docs = letters(11, 340).split(), random.Random(12), []
    for n in range(0, 800, 2):
        page = template + letters(1000 + n, 60).split()
        copy = list(page)
        for place in (*rng.sample(range(0, 330, 8), 4), 370, 385):
            copy[place] = f"w{rng.random()}"
        docs += [(n, " ".join(page)), (n + 1, " ".join(copy))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert {row.doc_id: row.class_id for row in near_duplicates(frame).collect()} == {n: n - n % 2 for n, _ in docs}


def test_short_texts_meet_those_one_word_longer(spark):
    docs = []
    for n in range(0, 60, 2):
        words = letters(3000 + n, 9 + n % 4 // 2).split()
        docs += [(n, " ".join(words[:-1])), (n + 1, " ".join(words))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {row.doc_id: row.class_id for row in near_duplicates(frame).collect()} == {n: n - n % 2 for n, _ in docs}


def test_a_copy_without_id_does_not_stand_for_the_others(spark):
    text = letters(21, 50)
    frame = spark.createDataFrame([(None, text), (7, text), (5, text)], "doc_id long, text string")
    rows = {(row.doc_id, row.class_id, row.kept) for row in near_duplicates(frame).collect()}
    assert rows == {(None, 5, False), (7, 5, False), (5, 5, True)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(n, rng.choice(["a", "a", "a", "b", "é", "z", None]), rng.choice([0, 1, 30, 200, 900])) for n in range(4000)]
    rows.append((4000, "only one", 77))
    frame = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5))
    result = mix(frame, [3, 1, 2]).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in result:
        sizes[row.source] += row["size"]
        taken[row.source] += row["size"] * row.copies
        targets[row.source] = row.target
        assert 0 <= row.copies <= 2
    # Shares by weight, with what is above twice a source's size dealt out again.
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: [3, 1, 2][place % 3] for place, source in enumerate(order)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weights[source] for source in order if source not in full)
        above = [source for source in order if source not in full and level * weights[source] > 2 * sizes[source]]
        if not above:
            break
        full.update(above)
        left -= sum(2 * sizes[source] for source in above)
    for source in order:
        expected = 2 * sizes[source] if source in full else level * weights[source]
        assert targets[source] == pytest.approx(expected)
        assert abs(taken[source] - expected) <= 900
    again = mix(frame.repartition(2), [3, 1, 2]).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def test_word_count_follows_its_pattern(odd_docs):
    for row in odd_docs.select("text", word_count("text").alias("words")).collect():
        assert row.words == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))


def test_languages_are_told_apart_on_documents_never_learnt_from(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    learnt = F.col("doc_id") % 4 != 2
    samples = training_samples(docs.where(learnt))
    rows = docs.where(~learnt & F.col("lang").isNotNull()).select("lang", identify("text", samples)["lang"].alias("found")).collect()
    assert sum(row.lang == row.found for row in rows) >= 0.95 * len(rows)


def test_languages_with_thousands_of_letters_are_told_apart(spark):
    """Everyday sentences; each text shares no whole sentence with the sample of its language."""
    samples = (
        ("ja", "今日は天気がとてもいいですね。私は毎朝コーヒーを飲みます。駅まで歩いて十分かかります。これはとても面白い本です。"),
        ("ko", "오늘은 날씨가 아주 좋습니다. 저는 매일 아침 커피를 마십니다. 역까지 걸어서 십 분 걸립니다. 이 책은 아주 재미있습니다."),
        ("zh", "今天天气非常好。我每天早上喝咖啡。走路到车站需要十分钟。这本书很有意思。我们明天一起去学校学习中文。"),
    )
    texts = {"ja": "私は毎日この本を飲みます。とてもいい駅ですね。", "ko": "저는 오늘 책을 아주 좋습니다.", "zh": "我今天去车站喝咖啡，这本书非常好。"}
    texts |= {"und": "² ½ ① 12"}
    found = spark.createDataFrame(list(texts.items()), "lang string, text string").select("lang", identify("text", samples)["lang"])
    assert all(wanted == lang for wanted, lang in found.collect())


def test_texts_without_letters_have_no_language(spark, odd_docs):
    samples = (("en", "the quick brown fox"), ("de", "der schnelle braune fuchs"))
    found = {row.text: row.found for row in odd_docs.select("text", identify("text", samples).alias("found")).collect()}
    for text in (None, "", " "):
        assert tuple(found[text]) == (UNKNOWN, 0.0)
    assert all(0 <= language.score <= 1 for language in found.values())
    untaught = odd_docs.select(identify("text", ())["lang"].alias("lang")).distinct().collect()
    assert [row.lang for row in untaught] == [UNKNOWN]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, size long")
    folder = new_work_path(spark, "test-empty")
    token_files.write_tokens(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.token_positions(spark, folder).count() == 0
    assert drop_common_lines(docs, new_work_path(spark, "test-lines")).count() == 0
    assert near_duplicates(docs).count() == 0
    assert mix(docs, [3, 1, 2]).count() == 0
    assert training_samples(docs) == ()


def test_hash_of_kept_lines_uses_the_whole_text(spark):
    text = letters(8, 50_000)
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    kept = drop_common_lines(frame, new_work_path(spark, "test-lines")).select(F.sha2("text", 256)).first()[0]
    assert kept == hashlib.sha256(text.encode()).hexdigest()


def test_shingles_of_every_text_are_counted(spark):
    texts = [f"one passage that all texts share and then word {n} of its own" for n in range(50)] + [None, ""]
    counts = shingle_counts(spark.createDataFrame([(text,) for text in texts], "text string").repartition(3))
    assert counts.sum() == sum(len(shingles(text)) for text in texts)
    assert (counts >= 50).sum() == 5
