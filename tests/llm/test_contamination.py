import random

from tidewater.llm import contamination

ITEM = "Last week Tom had 12 apples and Mary had 5 apples , so how many apples did Tom and Mary have ?"


def found(spark, texts, items=((1, ITEM),)):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.verbatim for r in contamination.find_benchmark_items(docs, benchmark).collect()}


def test_new_names_and_numbers_are_found(spark):
    renamed = ITEM.replace("Tom", "Ada").replace("Mary", "Bob").replace("12", "1,340").replace("5", "7.5")
    mixed_up = ITEM.replace("Tom had", "Ada had").replace("Mary had", "Bob had").replace("Tom and Mary", "Eve and Zoe")
    clean = "Last week it rained and nobody had any apples to speak of in the whole of the town ."
    texts = [f"Intro. {ITEM} More.", f"Intro. {renamed} More.", mixed_up, clean, None, ""]
    result = found(spark, texts)
    assert result[0, 1] is True and result[1, 1] is False
    assert not {(2, 1), (3, 1), (4, 1), (5, 1)} & set(result)


def test_tables_of_numbers_do_not_match(spark):
    numbers = " ".join(map(str, range(40)))
    assert found(spark, [" ".join(map(str, range(100, 140)))], [(1, numbers), (2, None)]) == {}


def test_exact_passages_count_whatever_changed_around_them(spark):
    item = (
        "A train leaves at 5 in the morning and carries several hundred tired workers across"
        " the wide valley before it stops for 5 minutes near the old mill"
    )
    assert found(spark, [item.replace("for 5", "for 8")], [(1, item)]) == {(0, 1): True}
    renamed = ITEM.replace("Tom had", "Ada had").replace("did Tom", "did Eve")
    assert found(spark, [renamed]) == {(0, 1): True}


def test_names_that_begin_sentences_are_found(spark):
    item = "Tom has 5 apples. Tom buys 7 more apples. How many apples does Tom have now?"
    short = "Tom has 5 apples. He eats 3. He buys 7. How many are left for Tom?"
    change = lambda text: text.replace("Tom", "Ada").replace("5", "6").replace("7", "9")
    other = "Eve saw 5 horses. Tom met 7 more people. How many roads does Rome have now?"
    texts = [item.replace("Tom", "Ada"), f"The Hague. {change(item)} The end.", change(short), other]
    assert found(spark, texts, [(1, item), (2, short)]) == {(0, 1): False, (1, 1): False, (2, 2): False}


def test_texts_in_capitals_are_found(spark):
    item = "Each day the old train from Lyon to Nice carries 300 tired people. Où était Émile when it left ?"
    texts = [item.upper(), item.replace("300", "450").upper(), f"READ THIS. {item.replace('Lyon', 'Metz')}"]
    assert found(spark, texts, [(1, item)]) == {(0, 1): True, (1, 1): False, (2, 1): True}


def test_copies_of_numbers_and_names_are_found(spark):
    item = "In 1990 Ada Bell , Tom Hill and Eve Ross won 3 , 5 and 7 of 12 games"
    assert found(spark, [f"See here: {item}."], [(1, item)]) == {(0, 1): True}


def test_short_items_must_occur_whole(spark):
    items = [(1, "name the seven hills of rome"), (2, "what is it")]
    assert found(spark, ["please name the seven hills of rome now", "the seven hills of rome", "tell me what is it now", "Well. What is it? No"], items) == {
        (0, 1): True, (3, 2): True}


def test_scripts_without_spaces_are_found(spark):
    items = [(1, "小明有五个苹果，他又买了三个，现在一共有几个？"), (2, "水的沸点是多少？"), (3, "แมวตัวนี้ชื่ออะไรและอายุเท่าไร")]
    texts = [f"题目：{items[0][1]}答案是八。", "你好。水的沸点是多少？一百度。", "小明有三本书，今天天气很好。", f"ก {items[2][1]} ข"]
    assert found(spark, texts, items) == {(0, 1): True, (1, 2): True, (3, 3): True}


def test_full_names_stand_for_first_names(spark):
    assert found(spark, [ITEM.replace("Tom", "Ada Bell").replace("Mary", "Bob")]) == {(0, 1): False}


def test_shared_instructions_alone_report_nothing(spark):
    order = "Read the text below with care and then pick the one answer that fits it best :"
    ends = ["which river runs through the old town", "why did the baker close his shop so early", "who wrote the letter that came on monday", "what did they find under the wooden floor"]
    items = [(i, f"{order} {end}") for i, end in enumerate(ends)] + [(9, f"{order} {ends[0]}")]
    assert found(spark, [order, f"{order} {ends[1]}"], items) == {(1, 1): True}


def test_exact_windows_match_brute_force(spark):
    rng = random.Random(6)
    text = lambda n: [rng.choice("red old sun hat map pen cup oak".split()) for _ in range(n)]
    items = {i: text(rng.randrange(6, 30)) for i in range(40)}
    docs = [text(rng.randrange(80)) for _ in range(60)]
    for doc in docs[:30]:
        item = items[rng.randrange(40)]
        at = rng.randrange(len(doc) + 1)
        begin = rng.randrange(3)
        doc[at:at] = item[begin : begin + rng.randrange(8, 30)]
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    want = {(d, i) for d, doc in enumerate(docs) for i, item in items.items() if runs(doc, min(12, len(item))) & runs(item, min(12, len(item)))}
    got = found(spark, [" ".join(doc) for doc in docs], [(i, " ".join(item)) for i, item in items.items()])
    assert len(want) > 10 and set(got) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contamination.find_benchmark_items(docs.limit(0), items).count() == 0
    assert contamination.find_benchmark_items(docs, items.limit(0)).count() == 0
