import pytest

from pawledger.days import DayRange, parse_day


@pytest.mark.parametrize(
    "text",
    [
        "2026-5-1",
        "20260501",
        "05/01/2026",
        "2026-02-30",
        "2026-05-01\n",
        "2026-W18-5",
        "",
    ],
)
def test_parse_day_rejects_malformed_or_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_last_chunk_is_truncated_to_range_end():
    chunks = DayRange.parse("2026-01-01..2026-01-17").chunks(7)
    assert list(map(str, chunks)) == [
        "2026-01-01..2026-01-07",
        "2026-01-08..2026-01-14",
        "2026-01-15..2026-01-17",
    ]


def test_reversed_range_has_no_chunks():
    assert DayRange.parse("2026-01-02..2026-01-01").chunks(7) == []


def test_previous_range_ends_day_before_start():
    assert DayRange.ending(parse_day("2026-03-03"), 7).previous() == DayRange.parse(
        "2026-02-18..2026-02-24"
    )
