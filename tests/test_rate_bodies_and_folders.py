"""Rate responses at the edge of validity, and incremental jobs over tables of part files.

The responses are made up for the tests.
"""

from __future__ import annotations

import pytest

from deflator.operators import rates

GOOD = '{"data": "01/02/2024", "valor": "0.53"}'
USABLE = {f"[{GOOD}]": True, f"\n\t[{GOOD}]\n": True, "[]": True, "[null]": False, f"[{GOOD}] x]": False,
          f"[{GOOD}][{GOOD}]": False, f"[{GOOD},null]": False, GOOD: False, f"[{GOOD}": False,
          '["{\\"data\\": \\"01/02/2024\\", \\"valor\\": \\"0.53\\"}"]': False, '"[{\\"data\\": \\"01/02/2024\\", \\"valor\\": \\"1\\"}]"': False,
          f'[{GOOD},"x"]': False, '[[]]': False,
          '[{"data": "01/02/2024", "valor": 0.53, "more": {"valor": "0.53"}}]': False}


@pytest.mark.parametrize("body,usable", USABLE.items())
def test_bodies_are_judged_whole(spark, body, usable):
    fetch = spark.createDataFrame([(1, "r", 433, None, 200, body)],
                                  "fetch_id long, run_id string, rate_code long, received_at timestamp_ntz, status int, body string")
    assert [r.usable for r in rates.checked_elements(fetch).select("usable").distinct().collect()] == [usable]
