"""Test that malformed JSON records are quarantined in full. All inputs are synthetic and deliberately corrupted."""

import pytest

from scrimlake.staging.tables import PLAYERS, TOURNAMENTS
from tests.plain_rules import parse_strict_json
from tests.support import tuples, write_inputs

PAYLOAD = '{"name": "A\\"b", "games": -1.5, "kda": [1, {"a": null}], "extra": {"b": ["c"]}, "gpm": true}'
DOCUMENT = '{"S9": [{"trname": "Cup", "nbgames": 12}, {"region": ["EU"], "x": {}}], "S10": [{"avgtime": null}]}'


def generate_mutations(text):
    """Yield truncations and single-character deletions, insertions and substitutions at every position."""
    for pos in range(len(text) + 1):
        yield from (text[:pos], text[pos:], text[:pos] + text[pos + 1 :])
        for character in '{}[]",:\\\t0x':
            yield from (
                text[:pos] + character + text[pos:],
                text[:pos] + character + text[pos + 1 :],
            )


def is_payload(value):
    return isinstance(value, dict)


def is_document(value):
    return is_payload(value) and all(
        isinstance(rows, list) and all(map(is_payload, rows)) for rows in value.values()
    )


@pytest.mark.parametrize(
    ("table", "column", "sound_text", "is_sound"),
    [
        (PLAYERS, "payload", PAYLOAD, is_payload),
        (TOURNAMENTS, "body", DOCUMENT, is_document),
    ],
    ids=["players", "tournaments"],
)
def test_flags_exactly_the_malformed_json_records(
    spark, tmp_path, table, column, sound_text, is_sound
):
    texts = sorted(set(generate_mutations(sound_text)))
    folder = write_inputs(
        tmp_path, **{table.archive: [{column: text} for text in texts]}
    )
    malformed_df = table.archived_records(spark, folder).filter("reason LIKE 'broken%'")
    expected = {text for text in texts if not is_sound(parse_strict_json(text))}
    assert {text for (text,) in tuples(malformed_df, "original")} == expected


def test_rejects_entire_document_with_null_or_wrongly_typed_entry(spark, tmp_path):
    cup = '{"trname": "Cup"}'
    malformed = [
        f'{{"S1": [{cup}], "S2": null}}',
        f'{{"S1": [{cup}, null]}}',
        f'{{"S1": [{cup}, 5]}}',
        '{"S1": null}',
    ]
    bodies = [*malformed, f'{{"S1": [{cup}], "S2": []}}', "{}"]
    records_df = TOURNAMENTS.archived_records(
        spark, write_inputs(tmp_path, tournament_docs=[{"body": b} for b in bodies])
    )
    expected = [
        (None, '{"trname":"Cup"}'),
        *(("broken_document", body) for body in sorted(malformed)),
    ]
    assert tuples(records_df, "reason", "original") == expected
