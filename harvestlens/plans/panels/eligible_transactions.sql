-- The banded training rows of the items that get a model.
-- uses: banded_transactions, item_support
SELECT * FROM banded_transactions SEMI JOIN item_support USING (item)
