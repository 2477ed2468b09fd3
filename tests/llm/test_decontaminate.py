"""Re-parameterised questions by hand, whole passages against a text search."""

from adlens.llm import decontaminate
from adlens.llm.decontaminate import contaminated, contaminated_documents

QUESTION = "Yesterday the baker Tom sold 12 loaves to Ann for 3.50 dollars each, and Tom kept the rest at home."


def _found(spark, texts, question=QUESTION):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, question), (8, "too short"), (None, question), (9, None)], "item_id long, text string")
    return {r["doc_id"]: r["exact"] for r in contaminated(docs, items).collect()}


def test_changed_parameters_are_caught(spark):
    changed = QUESTION.replace("Tom", "Bob").replace("Ann", "Eve").replace("12", "7").replace("dollars", "euros")
    mixed = QUESTION.replace("Tom", "Bob", 1).replace("3.50", "12")
    texts = [
        QUESTION, "Intro text. " + changed.replace(",", " -") + " More.", mixed, "The baker sold loaves to a man.", None, "", QUESTION.upper()[:20],
        QUESTION + " " + changed,
    ]
    # The third gives one name two values, so its slots do not agree.
    assert _found(spark, texts) == {0: True, 1: False, 7: False}


def test_copies_in_other_case_and_line_breaks(spark):
    broken = QUESTION.replace("and Tom", "and\nTom").replace("to Ann", "to \r\n Ann").replace("3.50 dollars", "3.50\u00a0dollars")
    texts = [QUESTION.lower(), QUESTION.upper(), QUESTION.title(), broken, broken.replace("Tom", "Bob"), QUESTION.lower().replace("12", "7")]
    assert _found(spark, texts) == {0: True, 1: True, 2: True, 3: True, 4: False, 5: False}


def test_short_question_after_a_lower_case_word(spark):
    texts = ["they ask How many apples has Tom", "they ask How many apples has Bob", "they ask How many pears has Tom"]
    assert _found(spark, texts, "How many apples has Tom") == {0: True, 1: False}


def test_two_values_may_become_the_same(spark):
    assert _found(spark, [QUESTION.replace("12", "5").replace("3.50", "5")]) == {0: False}


def test_one_of_two_equal_numbers_edited(spark):
    passage = (
        "They counted 12 ships in the north harbour on a cold and very quiet winter morning, while in the south harbour "
        "the old keeper saw another 12 ships that never came back to land."
    )
    assert _found(spark, [passage.replace("another 12", "another 13"), passage], passage) == {0: False, 1: True}


APPLES = (
    "Tom has 12 apples in his basket. Tom gives 3 apples to his sister Ann. Ann eats 2 apples on the way home. "
    "How many apples does Tom have left?"
)


def test_names_that_open_sentences(spark):
    both = APPLES.replace("Tom", "Bob").replace("Ann", "Eve")
    other = "Tom has 12 pears in the cellar. Tom sells 3 pears to his neighbour Ann. Ann bakes 2 cakes on the same day. How many pears does Tom have left?"
    texts = [APPLES.replace("Tom", "Bob"), both, "Maths: " + both.replace("12", "40"), other]
    assert _found(spark, texts, APPLES) == {0: False, 1: False, 2: False}


def test_slots_agree_over_a_whole_occurrence(spark):
    longer = APPLES.replace("the way home", "the long way home")
    bob = longer.replace("Tom", "Bob")
    assert _found(spark, [longer, bob, bob.replace("does Bob", "does Zoe")], APPLES) == {0: True, 1: False}


def test_items_under_five_words(spark):
    texts = ["Who wrote the play Hamlet?", "he asked: who wrote\nHamlet and left", "Who wrote Faust", "who", None]
    assert _found(spark, texts, "Who wrote Hamlet?") == {1: True}
    assert _found(spark, [*texts, "That is too short, he said."], QUESTION) == {5: True}


def test_large_benchmarks_give_the_same(spark, monkeypatch):
    texts = [QUESTION, QUESTION.replace("Tom", "Bob"), "nothing of the kind is said here"]
    for bound in ("BROADCAST_WINDOWS", "BROADCAST_HASHES"):
        monkeypatch.setattr(decontaminate, bound, 0)
        assert _found(spark, texts) == {0: True, 1: False}


def test_no_rows(spark):
    assert _found(spark, []) == {}
    docs = spark.createDataFrame([(None, QUESTION), (3, QUESTION), (3, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    assert [r["doc_id"] for r in contaminated(docs, items).collect()] == [3]
    assert contaminated(docs, items.limit(0)).count() == 0


def test_benchmark_passages_in_documents(spark, sf001):
    plain = lambda t: " ".join((t or "").lower().split())
    docs = {r["doc_id"]: plain(r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r["item_id"]: plain(r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    got = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(spark, sf001).collect()}
    assert expected and got == expected
