"""Operations for preparing language-model training text, each over whole tables of any size."""
