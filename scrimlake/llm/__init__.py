"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, and returns its rows
with result columns added. All operators follow these rules:

- Other columns pass through. A result column replaces an input column of the same name.
- Null text is treated as empty. Text is never truncated.
- A null `doc_id` is a valid id and sorts last.
- Empty input produces empty output.

Each operator's docstring describes how it handles ties and duplicate rows.
"""

from scrimlake.session import ship_module_to_executors

ship_module_to_executors(__name__)
