"""Food service warehouse: loads order documents and bonus events into a snowflake schema and computes settlements."""
