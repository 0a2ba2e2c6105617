"""Load planning: path layouts, file versions, backfill steps and freshness checks."""
