"""Output schemas of the reports: names, order and exact types (money sums
stay DECIMAL(22,2) even when summed over sums)."""

from __future__ import annotations

import pytest

from shoplens.plans import jobs

EXPECTED = {
    "channel_conversion_by_quarter": (
        "struct<year:int,quarter:int,gsearch_nonbrand_conv_rate:double,"
        "bsearch_nonbrand_conv_rate:double,brand_search_conv_rate:double,"
        "organic_search_conv_rate:double,direct_type_in_conv_rate:double>"
    ),
    "monthly_growth_trend": (
        "struct<year:int,month:int,sessions:bigint,orders:bigint,"
        "session_to_order_conv_rate:double,revenue_per_order:double,"
        "revenue_per_session:double>"
    ),
    "session_facts": (
        "struct<website_session_id:bigint,created_at:timestamp_ntz,user_id:bigint,"
        "device_type:string,channel:string,pageviews:bigint,landing_page:string,"
        "exit_page:string,orders:bigint,revenue:decimal(22,2)>"
    ),
    "channel_monthly_kpis": (
        "struct<year:int,month:int,channel:string,sessions:bigint,orders:bigint,"
        "revenue:decimal(22,2),conv_rate:double,revenue_per_session:double>"
    ),
    "bounce_rate_by_landing_page": (
        "struct<year:int,month:int,landing_page:string,sessions:bigint,"
        "bounced_sessions:bigint,bounce_rate:double>"
    ),
    "top_sessions_by_pageviews": (
        "struct<website_session_id:bigint,pageviews:bigint,first_seen:timestamp_ntz,"
        "last_seen:timestamp_ntz,distinct_urls:bigint>"
    ),
    "products_page_clickthrough": (
        "struct<year:int,month:int,sessions_to_product_page:bigint,"
        "clicked_to_next_page:bigint,clickthrough_rate:double,orders:bigint,"
        "products_to_order_rate:double>"
    ),
    "order_lines_with_refunds": (
        "struct<order_id:bigint,order_item_id:bigint,product_id:bigint,"
        "product_name:string,refund_amount_usd:decimal(12,2)>"
    ),
    "high_value_customers": (
        "struct<type:string,user_id:bigint,total_items:bigint,sum_of_prices:decimal(22,"
        "2),average_price_of_goods:double>"
    ),
    "product_revenue_margin_monthly": (
        "struct<year:int,month:int,mrfuzzy_rev:decimal(22,2),mrfuzzy_marg:decimal(23,2),"
        "lovebear_rev:decimal(22,2),lovebear_marg:decimal(23,2),"
        "birthdaybear_rev:decimal(22,2),birthdaybear_marg:decimal(23,2),"
        "minibear_rev:decimal(22,2),minibear_marg:decimal(23,2),total_revenue:decimal(22,"
        "2),total_margin:decimal(23,2)>"
    ),
    "product_refund_rates": (
        "struct<year:int,month:int,p1_orders:bigint,p1_refund_rate:double,"
        "p2_orders:bigint,p2_refund_rate:double,p3_orders:bigint,p3_refund_rate:double,"
        "p4_orders:bigint,p4_refund_rate:double>"
    ),
    "cross_sell_matrix": (
        "struct<primary_product_id:bigint,total_orders:bigint,_xsold_p1:bigint,"
        "_xsold_p2:bigint,_xsold_p3:bigint,_xsold_p4:bigint,p1_xsell_rt:double,"
        "p2_xsell_rt:double,p3_xsell_rt:double,p4_xsell_rt:double>"
    ),
    "order_facts": (
        "struct<order_id:bigint,created_at:timestamp_ntz,user_id:bigint,"
        "primary_product_id:bigint,price_usd:decimal(12,2),lines:bigint,"
        "cross_sell_lines:bigint,line_revenue:decimal(22,2),line_margin:decimal(23,2),"
        "refunds:bigint,refunded_usd:decimal(22,2),net_revenue:decimal(23,2)>"
    ),
    "product_monthly_kpis": (
        "struct<year:int,month:int,product_id:bigint,product_name:string,lines:bigint,"
        "revenue:decimal(22,2),margin:decimal(23,2),refunded_lines:bigint,"
        "refund_rate:double,refunded_usd:decimal(22,2)>"
    ),
    "customer_value_summary": (
        "struct<user_id:bigint,orders:bigint,first_order_at:timestamp_ntz,"
        "last_order_at:timestamp_ntz,spend:decimal(22,2),refunded:decimal(22,2),"
        "net_spend:decimal(23,2),sessions:bigint>"
    ),
    "cross_sell_pair_affinity": (
        "struct<product_a:bigint,product_b:bigint,pair_orders:bigint,orders_a:bigint,"
        "orders_b:bigint,support:double,confidence:double,lift:double>"
    ),
    "products_with_related_orders": (
        "struct<product_id:bigint,created_at:timestamp_ntz,product_name:string,"
        "related_orders:array<struct<order_id:bigint,created_at:timestamp_ntz,"
        "website_session_id:bigint,user_id:bigint,primary_product_id:bigint,"
        "items_purchased:bigint,price_usd:decimal(12,2),cogs_usd:decimal(12,2)>>>"
    ),
    "product_margin_ranking": (
        "struct<_id:struct<id:bigint>,price:decimal(22,2),cost:decimal(22,2),"
        "benefit:decimal(23,2)>"
    ),
    "order_price_discount": "struct<originalPrice:decimal(12,2),finalprice:decimal(15,3)>",
    "order_item_primary_flags": (
        "struct<_id:bigint,user_id:bigint,"
        "primary_product:array<struct<is_primary_item:int>>>"
    ),
    "basket_size_revenue": "struct<_id:bigint,total:decimal(22,2)>",
    "billing_test_value": (
        "struct<control_revenue:double,treatment_revenue:double,lift:double,"
        "billing_sessions_past_month:bigint,test_value:double>"
    ),
    "lander_test_incremental_orders": (
        "struct<conv_lift:double,sessions_since_test:bigint,incremental_orders:double,"
        "orders_per_month:double>"
    ),
    "lander_test_significance": (
        "struct<control_sessions:bigint,control_converted:bigint,"
        "treatment_sessions:bigint,treatment_converted:bigint,z_score:double,"
        "p_value:double>"
    ),
    "lander_funnel_click_rates": (
        "struct<segment:string,lander_click_rt:double,products_click_rt:double,"
        "mrfuzzy_click_rt:double,cart_click_rt:double,shipping_click_rt:double,"
        "billing_click_rt:double>"
    ),
    "ordered_funnel_by_landing_page": (
        "struct<year:int,month:int,landing_page:string,sessions:bigint,"
        "to_products:bigint,to_product_page:bigint,to_cart:bigint,to_shipping:bigint,"
        "to_billing:bigint,to_thankyou:bigint>"
    ),
    "session_paths": (
        "struct<website_session_id:bigint,pageviews:bigint,first_seen:timestamp_ntz,"
        "last_seen:timestamp_ntz,path:array<string>>"
    ),
    "page_transition_counts": (
        "struct<from_url:string,to_url:string,transitions:bigint,sessions:bigint>"
    ),
    "approx_distinct_users_by_month": (
        "struct<year:int,month:int,sessions:bigint,approx_users:bigint>"
    ),
    "approx_order_value_quantiles": (
        "struct<primary_product_id:bigint,orders:bigint,p50:double,p90:double,"
        "p99:double>"
    ),
    "data_quality_report": "struct<table_name:string,check_name:string,value:bigint>",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, tiny, name):
    assert getattr(jobs, name)(spark, tiny).schema.simpleString() == EXPECTED[name]
