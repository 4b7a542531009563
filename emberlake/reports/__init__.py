"""Reports over typed records, as read from a ``DayTable``. Duplicate rows are kept unless stated otherwise."""
