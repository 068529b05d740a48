"""The cheapest edits that make a dialogue alternate, found with numpy for many dialogues at once.

A dialogue is sound if its roles read: perhaps a system turn, then user and
assistant in turn, ending with the assistant.  Four states say where in that
pattern a dialogue stands.  Every turn then is a 4 x 4 table of costs from
state to state, and tables of 1, 2, 4, ... turns are combined until each turn
has the cost of everything from it to the dialogue's end.

The edits' initials are to be the smallest string among the cheapest ones.
Edits that keep to a cheapest way link (turn, state) nodes.  The nodes are
ranked by their next 1, 2, 4, ... edits, as in sorting suffixes, each with a
pointer to the node so many edits on; the ranks pick every node's edit and
the pointers lay out the whole path.

A dialogue may begin before the rows given or go on after them: ``after``
holds the costs of what follows, and ``entry`` the state reached before.
"""

from __future__ import annotations

import numpy as np

START, OPENED, ASKED, ANSWERED = range(4)
SYSTEM, USER, ASSISTANT, NO_ROLE, OTHER = range(5)  # roles by their initial; NO_ROLE is an empty role
NEVER = 1 << 40
DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their initials
LETTERS = np.array(["D", "I", "K", "R"])
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 3, 2, 2, 1

#: The state after a role, or -1 where the pattern allows no such role.
FOLLOWS = np.full((4, 5), -1)
FOLLOWS[START, [SYSTEM, USER]] = OPENED, ASKED
FOLLOWS[[OPENED, ANSWERED], USER] = ASKED
FOLLOWS[ASKED, ASSISTANT] = ANSWERED
FOLLOWS[:, NO_ROLE] = range(4)
#: The state after a turn of the only role, user or assistant, that fits each state.
ADDED = np.array([ASKED, ASKED, ANSWERED, ASKED])
ADDED_ROLE = np.array([USER, USER, ASSISTANT, USER])
#: What it costs to end in each state, by added turns.
END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])


def kind(role: np.ndarray, unusable: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """One number for all that matters about a turn."""
    return role * 4 + unusable * 2 + cut


def _edits(code: int) -> np.ndarray:
    """(edit, state, cost and next state) for one kind of turn; an added turn stays before it."""
    role, unusable, cut = code // 4, code // 2 % 2, code % 2
    out = np.full((4, 4, 2), NEVER)
    for state in range(4):
        out[DELETE, state] = DELETE_COST, state
        out[INSERT, state] = INSERT_COST, ADDED[state]
        if not unusable:
            out[REROLE, state] = REROLE_COST + cut * CUT_COST, ADDED[state]
            if FOLLOWS[state, role] >= 0:
                out[KEEP, state] = cut * CUT_COST, FOLLOWS[state, role]
    return out


EDITS = np.stack([_edits(code) for code in range(20)])


def _combine(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Cheapest costs from state to state over two stretches, one after the other."""
    out = one[:, :, 0, None] + two[:, None, 0]
    for middle in range(1, 4):
        np.minimum(out, one[:, :, middle, None] + two[:, None, middle], out=out)
    return out


def _tables() -> np.ndarray:
    added = np.full((4, 4), NEVER)
    for state in range(4):
        added[state, [state, ADDED[state], ADDED[ADDED[state]]]] = 0, INSERT_COST, 2 * INSERT_COST
        added[state, state] = 0
    turn = np.full((len(EDITS), 4, 4), NEVER)
    for code, edits in enumerate(EDITS):
        for edit in (DELETE, KEEP, REROLE):
            for state, (cost, to) in enumerate(edits[edit]):
                if cost < NEVER:
                    turn[code, state, to] = min(turn[code, state, to], cost)
    return _combine(np.broadcast_to(added, turn.shape), turn)


TURNS = _tables()


def stretch_costs(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Costs from every turn, in each state, to each state at its dialogue's end.

    ``first`` holds the place of every dialogue's first turn.
    """
    ends = np.append(first[1:], len(kinds))
    left = np.repeat(ends, ends - first) - np.arange(len(kinds))
    costs, reach = TURNS[kinds], 1
    while (further := np.flatnonzero(left > reach)).size:
        costs[further] = _combine(costs[further], costs[further + reach])
        reach *= 2
    return np.minimum(costs, NEVER)


class Paths:
    """The least of the cheapest edits from every turn and state of the dialogues.

    Each dialogue has a place for every turn and one for its end; a node is
    4 x place + state.
    """

    def __init__(self, kinds: np.ndarray, first: np.ndarray, after: np.ndarray | None = None):
        """``after``: the last dialogue goes on, at these costs from each state."""
        self.first = first + np.arange(len(first))
        self.ends = np.append(first[1:], len(kinds)) + np.arange(len(first))
        places = len(kinds) + len(first)
        self.turn = np.full(places, -1)
        self.turn[np.delete(np.arange(places), self.ends)] = np.arange(len(kinds))
        finish = np.tile(END, (len(first), 1))
        if after is not None:
            finish[-1] = after
        rest = stretch_costs(kinds, first)
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(kinds))))
        self.costs = np.empty((places, 4), np.int64)
        self.costs[self.turn >= 0] = (rest + finish[owner, None]).min(axis=2)
        self.costs[self.ends] = finish

        place, state = np.divmod(np.arange(4 * places), 4)
        self.target = np.full((4, 4 * places), -1)  # by edit: the next node on a cheapest way
        at_turn = self.turn[place] >= 0
        # An added turn stays at its place; dialogues that go on get theirs later.
        open_end = np.zeros(places, bool)
        if after is not None:
            open_end[self.ends[-1]] = True
        for edit in range(4):
            cost, to = EDITS[kinds[self.turn[place]] if len(kinds) else 0, edit, state].T
            usable = (cost < NEVER) & (~open_end[place] if edit == INSERT else at_turn)
            here = np.flatnonzero(usable)
            next_place = place[here] + (edit != INSERT)
            cheapest = self.costs[place[here], state[here]] == cost[here] + self.costs[next_place, to[here]]
            self.target[edit, here[cheapest]] = 4 * next_place[cheapest] + to[here][cheapest]
        self._rank()

    def _rank(self) -> None:
        nodes = np.arange(self.target.shape[1])
        edit = np.where((self.target >= 0).any(axis=0), (self.target >= 0).argmax(axis=0), -1)
        pointer = np.where(edit >= 0, self.target[edit, nodes], nodes)
        rank, self.pointers = edit + 1, [pointer]
        while (pointer[pointer] != pointer).any():
            rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
            pointer = pointer[pointer]
            self.pointers.append(pointer)
        # Of a node's cheapest edits: the smallest initial, then the target of the smallest rank.
        order = np.where(self.target >= 0, np.arange(4)[:, None] * (rank.max(initial=0) + 1) + rank[self.target], NEVER)
        self.edit = np.where(edit >= 0, order.argmin(axis=0), -1)

    def exits(self) -> np.ndarray:
        """The state in which the last dialogue leaves these rows, for each state at its first turn."""
        return self.pointers[-1][4 * self.first[-1] + np.arange(4)] % 4

    def edits(self, entry: int = START) -> dict[str, np.ndarray]:
        """All edits in order: dialogue, edit, turn (-1 at a dialogue's end), cost, and the role given or -1.

        ``entry`` is the state in which the first dialogue comes in.
        """
        dialogue = np.arange(len(self.first))
        node = 4 * self.first + START
        node[0] += entry
        step = np.zeros(len(node), np.int64)
        for level in range(len(self.pointers) - 1, -1, -1):
            on = self.pointers[level][node]
            more = self.edit[on] >= 0
            dialogue = np.concatenate([dialogue, dialogue[more]])
            step = np.concatenate([step, step[more] + (1 << level)])
            node = np.concatenate([node, on[more]])
        order = np.lexsort((step, dialogue))
        order = order[self.edit[node[order]] >= 0]
        dialogue, node = dialogue[order], node[order]
        edit, (place, state) = self.edit[node], np.divmod(node, 4)
        on = self.target[edit, node]
        return {
            "dialogue": dialogue,
            "edit": edit,
            "turn": self.turn[place],
            "cost": self.costs[place, state] - self.costs[on // 4, on % 4],
            "role": np.where((edit == INSERT) | (edit == REROLE), ADDED_ROLE[state], -1),
        }
