"""Hierarchical allocation of a token budget over a tree of mixing weights."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

WILDCARD = "*"
Path = tuple[str, ...]


@dataclass(frozen=True)
class Branch:
    """A node of the weight tree. Its weight is relative to the weights of its siblings."""

    path: Path
    weight: Fraction
    children: tuple["Branch", ...]

    @classmethod
    def from_config(
        cls, config: Mapping, path: Path = (), weight: float = 1
    ) -> "Branch":
        """Parse `{name: weight}` or `{name: [weight, {...}]}`, nested to any depth."""
        if weight < 0:
            raise ValueError(f"the weight of {'/'.join(path)} is negative")
        children = []
        for name, entry in config.items():
            child_weight, child_config = (
                entry if isinstance(entry, Sequence) else (entry, {})
            )
            children.append(cls.from_config(child_config, (*path, name), child_weight))
        return cls(path, Fraction(str(weight)), tuple(children))

    def walk(self) -> Iterator["Branch"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def capacity(self, available_tokens: Mapping[Path, int]) -> int:
        """Return the maximum number of tokens that can be allocated to the leaves of this subtree."""
        if not self.weight:
            return 0
        return (
            sum(child.capacity(available_tokens) for child in self.children)
            if self.children
            else available_tokens.get(self.path, 0)
        )


def allocate_budget(
    branch: Branch, budget: int, available_tokens: Mapping[Path, int]
) -> dict[Path, int]:
    """Return the token allocation per leaf. Allocations sum to `budget` unless the whole tree has fewer tokens.

    A node's shortfall is redistributed to its siblings in proportion to their weights. Only the part they cannot
    cover propagates to the parent, where it is redistributed to the parent's siblings in the same way.
    """
    if not branch.children:
        return {branch.path: min(budget, branch.capacity(available_tokens))}
    capacities = [child.capacity(available_tokens) for child in branch.children]
    shares = _allocate_capped_shares(
        budget, [child.weight for child in branch.children], capacities
    )
    return {
        path: n
        for child, share in zip(branch.children, shares)
        for path, n in allocate_budget(child, share, available_tokens).items()
    }


def _allocate_capped_shares(
    budget: int, weights: list[Fraction], capacities: list[int]
) -> list[int]:
    """Allocate integer shares proportional to weight and capped at capacity, lowest capacity-to-weight ratio first."""
    shares = [Fraction(0)] * len(weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: capacities[i] / weights[i],
    ):
        shares[i] = min(
            Fraction(capacities[i]), remaining_budget * weights[i] / remaining_weight
        )
        remaining_budget = remaining_budget - shares[i]
        remaining_weight = remaining_weight - weights[i]
    boundaries = [int(total) for total in accumulate(shares, initial=0)]
    return [end - start for start, end in zip(boundaries, boundaries[1:])]
