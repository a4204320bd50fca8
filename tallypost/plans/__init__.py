"""Messaging models and reports, implemented as DataFrame transformations.

``messages`` and ``statuses`` are the loaded tables. ``history`` is the message history, either read
from storage or built on demand with the columns that a report requires.
"""
