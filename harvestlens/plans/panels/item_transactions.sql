-- uses: training_transactions
SELECT * FROM training_transactions WHERE item = 'Meat, drover''s ulm'
