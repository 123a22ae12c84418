"""Input tables, typed text, versioned datasets and database copies."""
