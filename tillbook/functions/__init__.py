"""Column expressions for money, text, dates and strict parsing. All but `fold_text_column` run entirely in the JVM."""
