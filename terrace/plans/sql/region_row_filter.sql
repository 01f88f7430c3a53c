-- uses: _retail_silver, _retail_gold
SELECT * FROM sales WHERE region IN ('West Zone', 'Other')
