"""Generic DataFrame -> DataFrame operators that the travel plans compose."""
