import random

from daybook.operators.components import find_linked_groups
from tests.helpers import to_multiset, collect_multiset


def reference_components(records):
    """Compute the expected connected components by merging sets of records that share a link key."""
    components = {
        record_id: {record_id} for record_id, _ in records if record_id is not None
    }
    first_id_by_key = {}
    for record_id, link_key in records:
        if record_id is not None and link_key is not None:
            merged = (
                components[record_id]
                | components[first_id_by_key.setdefault(link_key, record_id)]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (record_id, min(component), len(component))
        for record_id, component in components.items()
    ]


def assert_components_match(frame, records):
    components_df = find_linked_groups(
        frame("id bigint, token string", records), "id", "token"
    )
    assert collect_multiset(components_df) == to_multiset(reference_components(records))


def test_long_chain_forms_single_component(frame):
    ids = random.Random(1).sample(range(-2_000, 2_000), 1_500)
    assert_components_match(
        frame, [(id_, str(n + step)) for n, id_ in enumerate(ids) for step in (0, 1)]
    )


def test_handles_hubs_cycles_and_isolated_nodes(frame, as_at_scale):
    rng = random.Random(2)
    records = [(rng.randrange(200), str(rng.randrange(200))) for _ in range(220)]
    records += [(id_, "hub") for id_ in range(300, 400)] + [
        (300, f"x{n}") for n in range(50)
    ]
    records += [
        (500, None),
        (501, None),
        (None, "hub"),
        (None, "0"),
        (502, "HUB"),
        (502, "HUB"),
    ]
    assert_components_match(frame, records)
