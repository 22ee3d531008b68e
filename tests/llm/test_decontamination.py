from starlens.llm.decontamination import contamination

ITEMS = [
    (1, "A farmer named Alice sells 12 apples and keeps 7 pears, then Alice buys 12 more plums at the market."),
    (2, "which of the following rivers flows through the old town and then into the northern sea"),
    (3, "too short item"),
    (4, None),
    (5, "1 2 3 4 5 6 7 8 9"),
]
# Invented texts around the items above.
DOCS = {
    "verbatim": "Some words first. " + ITEMS[0][1] + " And some after.",
    "other values": "A farmer named Bruno sells 340 apples and keeps 9.5 pears, then Bruno buys 340 more plums at the market.",
    "unsteady values": "A farmer named Bruno sells 340 apples and keeps 9 pears, then Carla buys 55 more plums at the market.",
    "shouted": "WHICH OF THE FOLLOWING!! RIVERS FLOWS\nTHROUGH THE OLD TOWN, AND THEN INTO THE NORTHERN SEA",
    "half": "which of the following rivers flows through the old harbour where nobody goes today",
    "clean": "A farmer sells apples and pears at the market and buys nothing, which is a pity for the old town. 1 2 3 4 5 6 7",
    "long": "filler " * 40_000 + ITEMS[1][1],
}


def test_items_are_found_with_other_values(spark):
    names = list(DOCS)
    rows = [(k, DOCS[n], "x") for k, n in enumerate(names)] + [(90, None, "x"), (91, "", "x"), (None, DOCS["shouted"], "x"), (0, DOCS["verbatim"], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    got = contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    named = {(names[r.doc_id] if r.doc_id is not None else None, r.item_id, r.reworded) for r in got}
    assert named == {("verbatim", 1, False), ("other values", 1, True), ("shouted", 2, False), ("long", 2, False), (None, 2, False)}
    assert len(got) == 5


def found(spark, items, docs):
    """{(place in docs, place in items): reworded}"""
    tables = [spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string") for name, texts in (("doc_id", docs), ("item_id", items))]
    return {(r.doc_id, r.item_id): r.reworded for r in contamination(*tables).collect()}


# An invented question that begins with a name's title and repeats a name and a number.
FARMER = "Farmer Alice sells 12 apples and keeps 7 pears for the winter, then Alice buys 12 more plums at the market."


def test_values_are_compared_in_their_own_places(spark):
    other = FARMER.replace("Alice", "Bruno").replace("12", "340")
    docs = [
        "here is some running text " + FARMER,
        "written in JavaScript by an iPhone owner of 3 cats, " + FARMER,
        "here is some running text " + other,
        "here is some running text " + other.replace("then Bruno", "then Carla"),
        other.replace("pears", "very ripe pears"),
    ]
    assert found(spark, [FARMER + " What does it cost her to do so in the end?"], [d + " What does it cost her to do so in the end?" for d in docs]) == {
        (0, 0): False, (1, 0): False, (2, 0): True, (4, 0): True,
    }


def test_a_consistent_copy_is_found_beside_inconsistent_ones(spark):
    asked = FARMER + " What does it cost her to do so in the end?"
    other = asked.replace("Alice", "Bruno").replace("12", "340")
    mixed = other.replace("then Bruno", "then Carla")
    longer = other.replace("pears", "very ripe pears")
    docs = [f"{mixed} {other}", f"{other} {mixed}", f"{mixed} {mixed}", f"{mixed} {'and so on ' * 300} {mixed} {longer}", f"{mixed} {asked}"]
    assert found(spark, [asked], docs) == {(0, 0): True, (1, 0): True, (3, 0): True, (4, 0): False}


def test_short_questions_are_found(spark):
    items = ["Who wrote Hamlet?", "Compute 12 * 7 + 3 - 8 / 2.", "What is the capital of France?", "What is 7 times 12", "word"]
    docs = [f"some text {item} And more." for item in items] + ["What is the capital of Spain?", "Compute 12 * 7 + 3 - 8 / 4.", "Who wrote Faust?", "some text What is 7 times 12 A) 84"]
    assert found(spark, items, docs) == {(0, 0): False, (1, 1): False, (2, 2): False, (3, 3): False, (5, 2): True, (8, 3): False}


def test_copies_in_other_case_are_found(spark):
    assert found(spark, [FARMER], [FARMER.lower(), FARMER.upper(), FARMER.title()]) == {(0, 0): False, (1, 0): False, (2, 0): False}


def test_no_documents_or_items(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(1, DOCS["verbatim"])], "doc_id long, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert contamination(docs, items.limit(0)).collect() == []


def test_every_planted_passage_is_found(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    plain = lambda text: " ".join((text or "").lower().split())
    wanted = [(i.item_id, plain(i.text)) for i in items.collect()]
    planted = {(d.doc_id, i) for d in docs.collect() for i, text in wanted if text in plain(d.text)}
    got = {(r.doc_id, r.item_id) for r in contamination(docs, items).collect()}
    assert planted and planted <= got and len(got) < 2 * len(planted) + 5
