"""Structured Streaming jobs that keep a ``Warehouse`` up to date as rows and files arrive.

Rows may be entered weeks late and must still be included, so no watermarks are used. Every job produces the
same tables regardless of arrival order and micro-batch boundaries, and replaying a micro-batch after a restart
is idempotent.
"""
