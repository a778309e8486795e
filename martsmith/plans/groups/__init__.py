"""Social network groups: a Data Vault of join and leave events, plus membership analytics."""
