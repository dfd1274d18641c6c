"""Test PageRank influence and community detection on the collaboration graph. All names are fictional."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from reelhouse.network.people import collaboration_communities, people_influence_rank
from tests.support import (
    assert_same_rows,
    row,
    run_named_sql,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("data", ["sample_dir", "dirty_dir"])
def test_influence_rank_matches_reference_power_iteration(request, spark, data):
    data_dir = request.getfixturevalue(data)
    edges = [
        (film, (name, role))
        for film, name, role in map(dict.values, run_named_sql(data_dir, "film_people"))
    ]
    film_degrees = Counter(film for film, _ in edges)
    person_degrees = Counter(person for _, person in edges)
    scores = dict.fromkeys(person_degrees, 1 / len(person_degrees))
    for _ in range(10):
        film_scores = Counter()
        for film, person in edges:
            film_scores[film] += scores[person] / person_degrees[person]
        scores = dict.fromkeys(person_degrees, 0.15 / len(person_degrees))
        for film, person in edges:
            scores[person] += 0.85 * film_scores[film] / film_degrees[film]

    actual = collect_tuples(people_influence_rank(spark, data_dir))
    assert_same_rows(
        actual,
        [(*person, person_degrees[person], score) for person, score in scores.items()],
    )
    assert sum(score for *_, score in actual) == pytest.approx(1)


def test_detects_communities_linked_by_hub_actor_and_large_cast(spark, tmp_path):
    rng = Random(1)
    communities = [
        {f"{community} {i}" for i in range(10)}
        for community in ("North", "South", "East", "West")
    ]
    casts = [
        [*rng.sample(sorted(community), 5), *["Star"] * (i % 2)]
        for community in communities
        for i in range(12)
    ]
    casts += [sorted(set().union(*communities)), ["Lone One", "Lone Two"]]
    data_dir = write_tables(
        tmp_path,
        movies_info=[row(i) for i in range(len(casts))],
        credits_and_tags=[
            *(
                row(i, cast_names=",".join(cast), directors=cast[0])
                for i, cast in enumerate(casts)
            ),
            row(None, cast_names="No Film"),
            row(0),
        ],
    )
    people = collaboration_communities(spark, data_dir).collect()
    detected = defaultdict(set)
    for person in people:
        detected[person.community_id].add(person.nome_pessoa)

    assert sorted(sorted(names - {"Star"}) for names in detected.values()) == sorted(
        map(sorted, [*communities, casts[-1]])
    )
    assert [len(detected[i]) for i in range(1, 6)] == [11, 10, 10, 10, 2]
    assert all(
        person.community_size == len(detected[person.community_id]) for person in people
    )
    assert min(people, key=lambda person: person.inside_share).nome_pessoa == "Star"
