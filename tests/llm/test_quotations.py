import random

from cadenza.llm.quotations import reply_chains


def test_links_replies_through_nested_quotes(spark):
    # Messages made up for the test.
    rows = [
        (1, "Shall we meet?"), (2, "Shall we meet?\n> Other topic"), (3, "Other topic"),
        (4, "Yes.\n>  shall we\n> meet?"), (5, "When?\n> Yes.\n>> Shall we meet?"), (6, "No.\n> > Other topic\n> Shall we meet?"),
        (7, None), (8, ""), (9, "> lost"), (None, "Yes."), (4, "Yes.\n>  shall we\n> meet?"),
    ]
    docs = spark.createDataFrame(rows, "message_id long, text string").selectExpr("'x' AS role", "*")
    got = sorted(((r.message_id, r.parent_id, r.thread_id, r.levels, r.text) for r in reply_chains(docs).collect()), key=str)
    assert got == sorted([
        (1, None, 1, 0, "Shall we meet?"), (2, None, 2, 1, "Shall we meet?"), (3, None, 3, 0, "Other topic"),
        (4, 1, 1, 1, "Yes."), (4, 1, 1, 1, "Yes."), (5, 4, 1, 2, "When?"), (6, 2, 2, 2, "No."), (7, None, 7, 0, ""),
        (8, None, 8, 0, ""), (9, None, 9, 1, ""), (None, None, None, 0, "Yes.")], key=str)
    order = {(r.thread_id, r.position): r.message_id for r in reply_chains(docs).where("thread_id = 1").collect()}
    assert order == {(1, 1): 1, (1, 2): 4, (1, 3): 4, (1, 4): 5}
    assert reply_chains(docs.limit(0)).count() == 0


def parents(spark, rows):
    found = reply_chains(spark.createDataFrame(rows, "message_id long, text string")).collect()
    return {r.message_id: r.parent_id for r in found if r.parent_id is not None}


def test_links_messages_quoted_in_part(spark):
    # Messages made up for the test.
    assert parents(spark, [
        (1, "Hello all,\n\nthe meeting is on Monday\nin the large room.\n\nBring your notes."), (2, "Hello all,\n\nlunch is at noon."),
        (3, "> the meeting is on Monday in\n> the large room.\nFine."), (4, "> Hello all,\n> lunch is at noon.\nGood."),
        (5, "> Bring your notes.\nWhich?\n> lunch is at noon.\nNo."), (6, "> in the large room.\nWhere?")],
    ) == {3: 1, 4: 2, 5: 1, 6: 1}


def test_deeper_quotes_tell_equal_messages_apart(spark):
    # Messages made up for the test.
    assert parents(spark, [
        (1, "Red?"), (2, "Blue?"), (3, "Why?\n> Red?"), (4, "Why?\n> Blue?"), (5, "Yes.\n> Why?\n>> Red?"), (6, "Yes.\n> Why?\n>> Blue?"),
        (7, "Good.\n> Yes.\n>> Why?\n>>> Blue?"), (8, "Sure.\n> never sent\n>> Blue?")],
    ) == {3: 1, 4: 2, 5: 3, 6: 4, 7: 6, 8: 2}


def test_parent_covers_most_of_the_quote(spark):
    # Messages made up for the test.
    assert parents(spark, [(1, "Hello all,"), (2, "The blue plan."), (3, "Hello all,\n\nThe blue plan.\n\nMore."),
                           (4, "> Hello all,\n>\n> The blue plan.\nYes.")]) == {4: 3}
    rng = random.Random(11)
    lines = [f"line {'x' * k}{k}" for k in range(12)]
    originals = {i: rng.sample(lines, rng.randrange(1, 6)) for i in range(40)}
    quotes = {i: rng.sample(lines, rng.randrange(1, 5)) for i in range(100, 160)}
    expected = {}
    for reply, quote in quotes.items():
        same = [i for i, own in originals.items() if own == quote]
        covered = {i: sum(len(line) for line in quote if line in own) for i, own in originals.items()}
        expected[reply] = min(same) if same else min(covered, key=lambda i: (-covered[i], i))
    rows = [(i, "\n\n".join(own)) for i, own in originals.items()]
    rows += [(i, "\n>\n".join(f"> {line}" for line in quote) + f"\nanswer {i}") for i, quote in quotes.items()]
    assert parents(spark, rows) == expected


def test_parent_among_many_holders_of_the_same_lines(spark):
    # Messages made up for the test.
    rows = [(i, f"Thanks a lot for your help.\n\nnote {i}") for i in range(100)]
    rows += [(i, f"See you on Monday.\n\nnote {i}") for i in range(100, 200)]
    rows += [(i, f"Thanks a lot for your help.\n\nSee you on Monday.\n\nnote {i}") for i in range(200, 300)]
    rows += [(300, "> Thanks a lot for your help.\n>\n> See you on Monday.\nFine."), (301, "> See you on Monday.\n> never sent\nWhen?")]
    assert parents(spark, rows) == {300: 200, 301: 100}


def test_parent_covers_most_of_quotes_made_of_frequent_lines(spark):
    # Messages made up for the test; every line stands in far more than 64 of them.
    rng = random.Random(5)
    lines = [f"line {'x' * (7 * k % 10)}{k}" for k in range(10)]
    originals = {i: rng.sample(lines, rng.randrange(1, 6)) for i in range(400)}
    quotes = {i: rng.sample(lines, rng.randrange(2, 9)) for i in range(1000, 1060)}
    covered = {reply: {i: sum(len(line) for line in quote if line in own) for i, own in originals.items()} for reply, quote in quotes.items()}
    rows = [(i, "\n\n".join([*own, f"note {i}"])) for i, own in originals.items()]
    rows += [(i, "\n>\n".join(f"> {line}" for line in quote) + f"\nanswer {i}") for i, quote in quotes.items()]
    assert parents(spark, rows) == {reply: min(sizes, key=lambda i: (-sizes[i], i)) for reply, sizes in covered.items()}
