"""Jobs taking a session and a tables folder, each returning a DataFrame; `*_SQL` constants state results in SQL."""
