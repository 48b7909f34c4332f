"""Jobs that validate and publish tables. All are idempotent and safe to rerun after an interruption."""
