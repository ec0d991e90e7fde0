"""Generate deliberately corrupted JSON lines for tests."""

import json
import random


def generate_corrupted_lines(line: str) -> set[str]:
    """Return truncations and single-character deletions and insertions at every position."""
    rng, variants = random.Random(1), set()
    for position in range(len(line) + 1):
        head, tail = line[:position], line[position:]
        variants |= {head, tail, head + tail[1:]}
        variants |= {
            head + character + tail for character in rng.sample('{}[],:"\\x\t0', 6)
        }
    return variants


def generate_injection_lines(line: str) -> set[str]:
    """Return JSON injection variants that would close or reopen an enclosing array or object."""
    suffixes = (
        '],"x":[1',
        '],"closed":true} junk',
        ',"closed":true}',
        ',"x":1',
        "]",
        "}",
        ",{}",
    )
    key_injections = (
        text
        for key in ("values_of_line", r"v\u0061lues_of_line", "line")
        for text in (f'1],"{key}":[{line}', f'{line},{{"{key}":"end"}}],"x":[1')
    )
    return {line + suffix for suffix in suffixes} | set(key_injections)


def parse_json_object(line: str) -> dict | None:
    """Parse the line with Python's `json` module, returning None unless it is a valid object."""
    try:
        parsed = json.loads(line)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None
