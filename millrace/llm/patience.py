"""Line-level patience diff of two documents, with a running time that depends on the shorter one."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

Match = tuple[int, int]


class HashedLines:
    """A document represented by its line hashes and sizes. Lines of size zero are not indexed."""

    def __init__(self, hashes: Sequence[int], sizes: Sequence[int]):
        self.hashes = hashes
        self.sizes = sizes
        self.places: dict[int, list[int]] = defaultdict(list)
        for pos, (line_hash, size) in enumerate(zip(hashes, sizes)):
            if size:
                self.places[line_hash].append(pos)

    def __len__(self) -> int:
        return len(self.hashes)

    def within(self, line_hash: int, span: range) -> list[int]:
        positions = self.places.get(line_hash, [])
        return positions[
            bisect_left(positions, span.start) : bisect_left(positions, span.stop)
        ]

    def size_of(self, block: range) -> int:
        return sum(self.sizes[block.start : block.stop])


def align_lines(left: HashedLines, right: HashedLines) -> list[Match]:
    """Return the position pairs of the lines matched by patience diff, increasing in both documents.

    The common prefix and suffix are matched first. In between, the longest increasing subsequence of lines that
    are unique on both sides is matched, and the gaps between those matches are aligned in the same way.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        for end, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_span
                and right_span
                and left.hashes[left_span[end]] == right.hashes[right_span[end]]
            ):
                matches.append((left_span[end], right_span[end]))
                left_span = left_span[remainder]
                right_span = right_span[remainder]
        if subsequence := _longest_increasing_subsequence(
            _anchors(left, left_span, right, right_span)
        ):
            matches += subsequence
            bounds = [
                (left_span.start - 1, right_span.start - 1),
                *subsequence,
                (left_span.stop, right_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def find_aligned_blocks(left: HashedLines, right: HashedLines) -> Iterator[range]:
    """Yield the line ranges of `left` that align with consecutive lines of `right`."""
    matches = align_lines(left, right)
    start = 0
    for i, (left_pos, right_pos) in enumerate(matches):
        if matches[i + 1 : i + 2] != [(left_pos + 1, right_pos + 1)]:
            yield range(matches[start][0], left_pos + 1)
            start = i + 1


def find_moved_blocks(
    left: HashedLines, right: HashedLines, aligned: set[int]
) -> Iterator[range]:
    """Yield line ranges of `left` that start outside `aligned` but also occur in `right`, reordered or fewer times."""
    shared_hashes = left.places.keys() & right.places.keys()
    end = 0
    for start in sorted(
        pos
        for line_hash in shared_hashes
        for pos in left.places[line_hash]
        if pos not in aligned
    ):
        if start >= end:
            end = start
            right_pos = right.places[left.hashes[start]][0]
            while (
                end < len(left)
                and right_pos < len(right)
                and left.hashes[end] == right.hashes[right_pos]
            ):
                end, right_pos = end + 1, right_pos + 1
            yield range(start, end)


def _anchors(
    left: HashedLines, left_span: range, right: HashedLines, right_span: range
) -> list[Match]:
    """Match lines that occur exactly once in each span, falling back to pairing repeated lines in order."""
    shorter, span = (
        (left, left_span) if len(left_span) <= len(right_span) else (right, right_span)
    )
    line_hashes = set(shorter.hashes[span.start : span.stop])
    occurrences = [
        (left.within(line_hash, left_span), right.within(line_hash, right_span))
        for line_hash in line_hashes
    ]
    unique_matches = [
        (left_hits[0], right_hits[0])
        for left_hits, right_hits in occurrences
        if len(left_hits) == len(right_hits) == 1
    ]
    return sorted(
        unique_matches
        or (
            match
            for left_hits, right_hits in occurrences
            for match in zip(left_hits, right_hits)
        )
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Use patience sorting: place each match on the leftmost valid pile, then backtrack from the last pile."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]
