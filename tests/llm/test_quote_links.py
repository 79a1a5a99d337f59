from amity.llm import quote_links


def conversations(spark, rows):
    frame = spark.createDataFrame(rows, "message_id long, sent_at long, text string, depth string").repartition(3)
    return {r.message_id: r for r in quote_links.conversations(frame).collect()}


# messages made up for the test
THREAD = [
    (1, 1, "Shall we meet on Monday?\nI am free all day.", "clashing name"),
    (2, 2, "Monday is fine.\n\nOn Sunday, Ann wrote:\n> Shall we meet on\n> Monday? I am free all day.", None),
    (3, 3, "> > Shall we meet on Monday?\n>> I am free all day.\n> Monday is fine.\nGood, thanks!", None),
    (4, 4, "Thanks!", None),
    (5, 5, ">>> unknown\n> monday is FINE\n\nI can come too.", None),
    (6, 6, "> Thanks!\nYou are welcome.", None),
    (7, 7, None, None),
    (8, 8, "", None),
    (9, 9, "> nobody wrote this\nReally?", None),
]


def test_thread_is_rebuilt(spark):
    got = conversations(spark, THREAD)
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (1, 2, 2), 6: (4, 4, 1),
        7: (7, None, 0), 8: (8, None, 0), 9: (9, None, 0)}
    assert got[2].own_text == "Monday is fine."
    assert got[3].own_text == "Good, thanks!"
    assert got[5].own_text == "I can come too."
    assert got[7].own_text == ""


def test_latest_earlier_writer_in_a_common_passage_and_a_long_chain(spark):
    # made up: everybody says the same, half of them quoting what was last said; then 300 answers in a row
    common = [(i, i, "> see you\nNo." if i % 2 else "See you!", None) for i in range(2000)]
    chain = [(5000 + i, 5000 + i, f"> step {i - 1}\nstep {i}" if i else "step 0", None) for i in range(300)]
    got = conversations(spark, common + chain)
    assert all(got[i].parent_id == (i - 1 if i % 2 else None) for i in range(2000))
    assert all((got[5000 + i].conversation_id, got[5000 + i].depth) == (5000, i) for i in range(300))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    frame = spark.createDataFrame(
        [(1, 1, "hello there"), (1, 1, "hello there"), (2, 2, "> hello there\nhi"), (None, 3, "> hello there")],
        "message_id long, sent_at long, text string")
    rows = [(r.conversation_id, r.message_id) for r in quote_links.conversations(frame).collect()]
    assert sorted(rows, key=str) == [(1, 1), (1, 1), (1, 2), (None, None)]
    assert quote_links.conversations(frame.limit(0)).count() == 0


def test_ids_used_again_make_no_circle(spark):
    got = conversations(spark, [(1, 1, "first words", None), (2, 2, "> first words\nsecond words", None),
                                (1, 3, "> second words\nthird words", None)])
    assert got[2].parent_id == 1 and got[1].parent_id is None


def test_long_text(spark):
    text = "\n".join(f"line {i}" for i in range(50_000))
    got = conversations(spark, [(1, 1, text, None), (2, 2, "yes\n> " + text.replace("\n", "\n> "), None)])
    assert got[2].parent_id == 1 and got[2].own_text == "yes"
