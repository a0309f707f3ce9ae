"""The delivery warehouse: a star schema with surrogate-keyed dimensions, plus its load jobs and views."""
