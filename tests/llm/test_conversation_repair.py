"""All conversations here are made up for the tests."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm.conversation_repair import Turn, cheapest_edits, repair_report, repaired_turns


def every_repair(turns):
    """(cost, edits) of all repairs with at most two insertions in a row."""
    found = [(0, "", "")]
    for turn in [*turns, None]:
        for _ in range(2):
            found = list({*found, *((c + 2, e + "I", r + x) for c, e, r in found if not e.endswith("II") for x in "ua")})
        if turn is None:
            break
        extra = int(turn.unfinished)
        step = [(c + 3, e + "D", r) for c, e, r in found]
        if not turn.goes:
            step += [(c + extra, e + "K", r + turn.initial) for c, e, r in found]
            step += [(c + 2 + extra, e + "R", r + x) for c, e, r in found for x in "ua"]
        found = [(c, e, r) for c, e, r in step if re.fullmatch("s?(ua)*u?", r)]
    return min((c, e) for c, e, r in found if re.fullmatch("(s?(ua)+)?", r))


turn = st.builds(Turn, st.sampled_from("suax"), st.sampled_from([False, False, True]), st.booleans())


@settings(max_examples=200, deadline=None)
@given(st.lists(turn, max_size=5))
def test_edits_are_the_cheapest_of_all_and_first_in_order(turns):
    assert cheapest_edits(turns) == every_repair(turns)


def test_time_grows_with_the_turns():
    users = [Turn("u", False, False)] * 30_000 + [Turn("s", False, True)] * 30_000
    start = time.process_time()
    cost, edits = cheapest_edits(users)
    assert time.process_time() - start < 20 and len(edits) >= 60_000 and cost == 30_000 + 30_000 * 3


def test_a_conversation_with_every_fault(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", " \n"),
        (1, 5, "assistant", "Good day"), (1, 6, "assistant", "Good day!"), (1, 7, None, None), (2, 3, "assistant", "No."), (2, 3, "assistant", "No."),
        (3, 0, "user", "Why?"), (3, 1, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, place int")
    known = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, known).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][:7] == (2, 2, 1, 1, 4, 12, "KKDDDKD")
    assert got[1][7] == sha("system:Be kind.\nuser:Hello?\nassistant:Good day!")
    assert got[2] == (0, 0, 1, 0, 1, 5, "IKD", sha("user:\nassistant:No."))
    assert got[3] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Why?\nassistant:So."))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", sha(""))
    lines = repaired_turns(turns).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r.edit, r.role, r.text) for r in lines if r.conv_id > 1] == [
        (2, 0, "I", "user", ""), (2, 1, "K", "assistant", "No."), (3, 0, "K", "user", "Why?"), (3, 1, "K", "assistant", "So."),
    ]
    assert repair_report(turns.limit(0)).collect() == [] and repaired_turns(turns.limit(0)).collect() == []


def test_rows_without_an_id_and_a_very_long_conversation(spark):
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(4)] + [(7, i, "user", f"Text {i}!") for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_report(turns).collect()}
    assert got[None].audit == "KKKK" and got[7].cost == 20_000 and got[7].illegal == 19_999
