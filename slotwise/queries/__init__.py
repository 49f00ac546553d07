"""Ready-made entry points: each takes a session and an input folder and returns a DataFrame.

Those that write take an ``out_dir``; without one they use a scratch folder that lasts as long as the
application. Beside each module, a ``*_sql`` module states the same results in DuckDB SQL for the tests.
"""
