"""Passes over a graph in which only the users' values travel.

Users are dealt into blocks by a hash of their id, and the links of a block are put in order
once. In each pass a block gets the values of all friends of its users, and sends on those of its
own. A user's value goes to a block once, however many friends they have there, and in
an order that both blocks know from their links, so no ids are sent with it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from amity.operators.graph import both_directions
from amity.session import written

#: Links (each edge has two) in a block, about; only a matter of memory.
LINKS_PER_BLOCK = 1 << 21

_ARRAYS = {"users": np.int64, "first": np.int64, "friends": np.int32, "targets": np.int32, "sizes": np.int64,
           "sent": np.int32, "own": np.int32}
_BLOCKS = "block int, " + ", ".join(f"{name} binary" for name in _ARRAYS)
#: ``sender`` is null for what a block keeps for itself; ``change`` is how much the pass changed there.
_MAIL = "block int, sender int, content binary, change double"


@dataclass
class Block:
    """Users of one block and their links.

    The links of user ``i`` begin at ``first[i]``; ``friends`` are places in the values received. Of
    ``sent``, places in ``users``, the first ``sizes[0]`` go to the block ``targets[0]``, and so on.
    ``own`` are the places, among the values received, of those that the block sent to itself.
    """
    number: int
    users: np.ndarray
    first: np.ndarray
    friends: np.ndarray
    targets: np.ndarray
    sizes: np.ndarray
    sent: np.ndarray
    own: np.ndarray

    @property
    def degrees(self) -> np.ndarray:
        return np.diff(self.first, append=len(self.friends))

    def take_own(self, received: np.ndarray, values: np.ndarray) -> None:
        """Put the users' new ``values`` among those received, where they are each other's friends."""
        if len(self.own):
            at = int(np.searchsorted(self.targets, self.number))
            start = int(self.sizes[:at].sum())
            received[self.own] = values[self.sent[start:start + len(self.own)]]


#: ``(block, what it kept, values received) -> (what it keeps, value of each user, change)``.
Update = Callable[[Block, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]]


def _ordered(links: pa.Table) -> pa.Table:
    """One row with the arrays of a ``Block``, from its ``(block, user_id, partner_id, target)``."""
    user, partner, target = (links.column(c).to_numpy() for c in ("user_id", "partner_id", "target"))
    order = np.argsort(user, kind="stable")
    user, partner, target = user[order], partner[order], target[order]
    users, first, own = np.unique(user, return_index=True, return_inverse=True)
    # friendship is mutual: who has friends in a block is also whom that block's users have as friends here
    by_target = np.lexsort((own, target))
    fresh = np.diff(own[by_target], prepend=-1).astype(bool) | np.diff(target[by_target], prepend=-1).astype(bool)
    sent = by_target[fresh]
    targets, sizes = np.unique(target[sent], return_counts=True)
    by_friend = np.lexsort((partner, target))
    places = np.cumsum(np.diff(partner[by_friend], prepend=partner[by_friend[0]] - 1).astype(bool)
                       | np.diff(target[by_friend], prepend=-1).astype(bool)) - 1
    friends = np.empty(len(user), np.int32)
    friends[by_friend] = places
    received = np.unique(places[target[by_friend] == links.column("block")[0].as_py()])
    arrays = dict(users=users, first=first, friends=friends, targets=targets, sizes=sizes, sent=own[sent], own=received)
    return pa.table({"block": links.column("block")[:1]} | {
        name: pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in _ARRAYS.items()})


def _block(table: pa.Table) -> Block:
    return Block(table.column("block")[0].as_py(), *(
        np.frombuffer(table.column(name)[0].as_buffer(), kind) for name, kind in _ARRAYS.items()))


def _mail(block: Block, kept: np.ndarray, values: np.ndarray, change: float) -> pa.Table:
    parts = np.split(values[block.sent], np.cumsum(block.sizes)[:-1])
    n = len(parts)
    return pa.table({
        "block": pa.array([*block.targets.tolist(), block.number], pa.int32()),
        "sender": pa.array([block.number] * n + [None], pa.int32()),
        "content": pa.array([part.tobytes() for part in parts] + [kept.tobytes()], pa.binary()),
        "change": pa.array([None] * n + [float(change)], pa.float64())})


class GraphBlocks:
    """The links of ``edges`` in blocks, kept on the executors' disks until ``close``."""

    def __init__(self, edges: DataFrame):
        self.n_blocks = max(1, -(-2 * edges.count() // LINKS_PER_BLOCK))
        links = both_directions(edges).select(
            self._block_of("user_id").alias("block"), "user_id", "partner_id", self._block_of("partner_id").alias("target"))
        self.blocks = (links.groupBy("block").applyInArrow(_ordered, _BLOCKS)
                       .repartition(self.n_blocks, "block").persist(StorageLevel.DISK_ONLY))

    def _block_of(self, user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(self.n_blocks)).cast("int")

    def close(self) -> None:
        self.blocks.unpersist()

    def begin(self, start: Callable[[Block], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """The first values, from ``start(block) -> (what it keeps, value of each user)``."""
        def run(table: pa.Table) -> pa.Table:
            block = _block(table)
            return _mail(block, *start(block), 0.0)

        return written(self.blocks.groupBy("block").applyInArrow(run, _MAIL))

    def advance(self, mail: DataFrame, update: Update, kind: type) -> DataFrame:
        """One pass: every block takes the values sent to it, of type ``kind``, and sends new ones."""
        def run(table: pa.Table, letters: pa.Table) -> pa.Table:
            block = _block(table)
            letters = letters.sort_by("sender")  # nulls come last
            contents = [np.frombuffer(c.as_buffer(), kind) for c in letters.column("content")]
            return _mail(block, *update(block, contents[-1], np.concatenate(contents[:-1])))

        return written(self.blocks.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(run, _MAIL))

    def kept(self, mail: DataFrame, kind: type, column: str, part: int = 0) -> DataFrame:
        """``(user_id, column)`` from what the blocks keep: one value per user, or the given one of several parts."""
        def run(table: pa.Table, letters: pa.Table) -> pa.Table:
            users = _block(table).users
            values = np.frombuffer(letters.column("content")[0].as_buffer(), kind)[part * len(users):][:len(users)]
            return pa.table({"user_id": users, column: values.astype(np.float64)})

        own = mail.where(F.col("sender").isNull())
        return written(self.blocks.groupBy("block").cogroup(own.groupBy("block"))
                       .applyInArrow(run, f"user_id long, {column} double"))
