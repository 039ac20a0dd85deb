"""DataFrame operators that conform, roll up and order the event fact."""
